"""Hard negatives against a search of all pairs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardinal.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<float>, rank int, block string"


def by_all_pairs(rows, least=30, most=90, positives=5, negatives=10):
    known = {}
    for vec_id, label, vector, *_ in sorted((r for r in rows if r[0] is not None and r[1] is not None and r[2] is not None
                                             and all(x is not None and np.isfinite(x) for x in r[2])), key=lambda r: r[:2]):
        known.setdefault(vec_id, (label, [int(np.floor(256 * float(np.float32(x)))) for x in vector]))
    found = set()
    for anchor in (i for i in known if i % 10 == 0):
        scores = {i: sum(x * y for x, y in zip(known[anchor][1], v)) for i, (_, v) in known.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if known[i][0] == known[anchor][0]][:positives]:
            goal = scores[positive]
            others = [i for i in order if known[i][0] != known[anchor][0] and least * goal <= 100 * scores[i] <= most * goal]
            found |= {(anchor, positive, place, i, goal, scores[i]) for place, i in enumerate(others[:negatives], 1)}
    return found


@pytest.fixture(scope="module")
def rows():
    """Vectors near ten centres, many exact copies among them, and rows that cannot take part."""
    pick = random.Random(3)
    centres = [[pick.gauss(0, 1) for _ in range(33)] for _ in range(10)]
    made = []
    for i in range(600):
        vector = centres[0] if i % 3 == 0 else [x + pick.gauss(0, 0.5) for x in centres[pick.randrange(10)]]
        made.append((i, pick.randrange(4), vector, 1, "x"))
    odd = [(1000, None, centres[0]), (1010, 1, None), (1020, 1, [float("nan")] * 33), (1030, 2, [None] + centres[1][1:]),
           (1040, 1, [float("inf")] * 33), (1050, 1, []), (1060, 2, centres[2][:5]), (None, 1, centres[1]), (1070, 9, centres[3])]
    return made + [(*row, None, None) for row in odd] + [made[10], (20, 3, centres[4], 1, "repeated id")]


def test_equals_a_search_of_all_pairs(spark, rows, monkeypatch):
    monkeypatch.setattr(H, "TILE", (7, 50))
    monkeypatch.setattr(H, "ANCHOR_ROWS", 20)
    got = H.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(got) > 500
    assert {tuple(r) for r in got} == by_all_pairs(rows) and len(set(got)) == len(got)


def test_nothing_to_search_gives_no_rows(spark, rows):
    empty = spark.createDataFrame([], SCHEMA)
    assert H.hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert H.hard_negatives(spark.createDataFrame(rows[:9], SCHEMA), F.lit(False)).count() == 0


def test_vectors_too_long_for_exact_scores_are_refused(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        H.hard_negatives(spark.createDataFrame([(0, 1, [1e9], 1, "")], SCHEMA), F.col("vec_id") == 0).count()


@pytest.mark.parametrize("shape", [(1, 1, 1), (64, 64, 64), (65, 130, 67), (200, 64, 333), (3, 500, 70), (0, 64, 80)])
def test_product_is_exact(shape):
    draw = np.random.default_rng(5)
    a, b = draw.integers(-1 << 24, 1 << 24, shape[:2]), draw.integers(-1 << 24, 1 << 24, shape[1:])
    assert (H.multiply(a, b) == a @ b).all()
    assert (H.multiply(a << 3, b) == (a << 3) @ b).all()
