import math

import pytest
from pyspark.sql import functions as F

from cardinal.operators.relational import page
from cardinal.plans import ingest as IG
from tests.conftest import assert_same_rows


def test_call_feedback_ingest_and_rerun(spark, root, tmp_path):
    out = str(tmp_path / "calls")
    assert_same_rows(IG.run_call_feedback_ingest(spark, root, out_dir=out), IG.CALL_FEEDBACK_INGEST_SQL, root)
    again = IG.run_call_feedback_ingest(spark, root, out_dir=out)
    assert again.count() == again.select("call_id").distinct().count()


def test_card_movements_ingest_and_rerun(spark, root, tmp_path):
    out = str(tmp_path / "mov")
    assert_same_rows(IG.run_card_movements_ingest(spark, root, out_dir=out), IG.CARD_MOVEMENTS_INGEST_SQL, root)
    again = IG.run_card_movements_ingest(spark, root, out_dir=out)
    assert again.count() == again.select("movement_id").distinct().count()


def _within_rank(values, q, v, tol=0.01):
    s = sorted(float(x) for x in values)
    v = float(v)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return any(abs(r - q * n) <= tol * n + 1 for r in ranks)


def test_top_distinct_with_many_copies(spark):
    from cardinal.operators.relational import top_distinct

    rows = [(k, k // 2) for k in range(100) for _ in range(1 + 200 * (k == 99))] + [(500, None)]
    got = top_distinct(spark.createDataFrame(rows, "k int, v int"), "k", "v", 5).orderBy("position").collect()
    assert [(r.position, r.k) for r in got] == [(1, 98), (2, 99), (3, 96), (4, 97), (5, 94)]
    assert top_distinct(spark.createDataFrame([], "k int, v int"), "k", "v", 5).count() == 0


def test_deep_pages_equal_shallow_ones(spark):
    rows = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("n"), F.lit("x").alias("text"))
    for page_no, size in ((1, 10), (40, 100), (3, 1700), (9, 600), (20, 400)):
        deep = sorted(map(tuple, page(rows, [F.desc("n")], page_no, size, shallow=0).collect()))
        assert deep == sorted(map(tuple, page(rows, [F.desc("n")], page_no, size).collect()))
        assert len(deep) == max(0, min(size, 5000 - (page_no - 1) * size))
    assert page(rows.where("n < 0"), [F.desc("n")], 2, 10, shallow=0).count() == 0
