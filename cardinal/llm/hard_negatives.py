"""Hard negatives for contrastive training: texts that score close to a positive but have another label.

Scores are integer inner products, so results do not depend on how the work is split. Anchors and
candidates are dealt into bounded blocks, and each pair of blocks is multiplied in tiles by Strassen's
recursion: seven half-size products instead of eight, at the price of additions, which are exact on
integers. Each block keeps its best few candidates for an anchor, and the best of all blocks follow
from those. Positives come first, since they decide in which range of scores a negative must lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardinal.session import materialize

POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of its positive.
LEAST_SHARE, MOST_SHARE = 30, 90
SCALE = 256

ANCHOR_ROWS = 8_192  # in one block
CANDIDATE_ROWS = 65_536
TILE = 512, 4_096
LEAF = 32  # the smallest side that is still halved is twice as long
NONE = np.int64(-1 << 62)  # stands for a pair that does not count


def _leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A small product; floats are exact, and much faster, while every sum stays below 2**53."""
    largest = max(int(np.abs(a).max(initial=0)), 1) * max(int(np.abs(b).max(initial=0)), 1)
    if largest * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion; odd sides are padded with zeros."""
    rows, inner, columns = a.shape[0], a.shape[1], b.shape[1]
    if min(rows, inner, columns) < 2 * LEAF:
        return _leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    r, k, c = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:r, :k], a[:r, k:], a[r:, :k], a[r:, k:]
    b11, b12, b21, b22 = b[:k, :c], b[:k, c:], b[k:, :c], b[k:, c:]
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    out = np.empty((2 * r, 2 * c), np.int64)
    out[:r, :c] = m1 + m4 - m5 + m7
    out[:r, c:] = m3 + m5
    out[r:, :c] = m2 + m4
    out[r:, c:] = m1 - m2 + m3 + m6
    return out[:rows, :columns]


class Best:
    """The best ``size`` candidates of each row seen so far: highest score first, then smallest id."""

    def __init__(self, rows: int, size: int):
        self.size = size
        self.rows = self.scores = self.ids = np.zeros(0, np.int64)
        self.floor = np.full(rows, NONE + 1)  # a lower score cannot enter its row any more

    def add(self, at: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a tile of scores; ``at`` numbers its rows, ``ids`` names its columns."""
        floor = self.floor[at]
        if scores.shape[1] > self.size:
            floor = np.maximum(floor, np.partition(scores, -self.size, axis=1)[:, -self.size])
        row, column = np.nonzero(scores >= floor[:, None])
        rows = np.concatenate((self.rows, at[row]))
        kept = np.concatenate((self.scores, scores[row, column]))
        names = np.concatenate((self.ids, ids[column]))
        order = np.lexsort((names, -kept, rows))
        rows, kept, names = rows[order], kept[order], names[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == self.size - 1
        self.floor[rows[last]] = kept[last]
        stays = place < self.size
        self.rows, self.scores, self.ids = rows[stays], kept[stays], names[stays]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors of a block as rows of equal width; shorter ones end in zeros."""
    rows = [np.frombuffer(v, "<i4") for v in column.to_pylist()]
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


class Block:
    """The rows of one block in ascending order of id, each id once."""

    def __init__(self, table: pa.Table, width: int):
        table = table.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("vector", "ascending")])
        ids = table.column("vec_id").to_numpy()
        first = np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))
        self.table = table.take(first)
        self.ids, self.labels = ids[first], self.table.column("label").to_numpy()
        self.vectors = _matrix(self.table.column("vector"), width)

    def parts(self, rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for at in range(0, len(rows), size):
            yield rows[at:at + size]


def _width(*tables: pa.Table) -> int:
    return max((len(v) // 4 for t in tables for v in t.column("vector").to_pylist()), default=0)


def _positives(anchors: pa.Table, candidates: pa.Table, size: int) -> pa.Table:
    """The best candidates of each anchor's own label in one pair of blocks."""
    width = _width(anchors, candidates)
    left, right = Block(anchors, width), Block(candidates, width)
    best = Best(len(left.ids), size)
    by_label = np.argsort(right.labels, kind="stable")  # keeps the order of ids within a label
    labels = right.labels[by_label]
    for label in np.unique(left.labels):
        same = by_label[slice(*np.searchsorted(labels, [label, label + 1]))]
        for rows in left.parts(np.flatnonzero(left.labels == label), TILE[0]):
            for columns in right.parts(same, TILE[1]):
                scores = multiply(left.vectors[rows], right.vectors[columns].T)
                scores[left.ids[rows][:, None] == right.ids[columns]] = NONE
                best.add(rows, scores, right.ids[columns])
    return pa.table({"anchor_id": left.ids[best.rows], "vec_id": best.ids, "score": best.scores})


def _negatives(anchors: pa.Table, candidates: pa.Table, size: int, least: int, most: int) -> pa.Table:
    """For each anchor and positive, the best candidates of other labels in the positive's range."""
    width = _width(anchors, candidates)
    left, right = Block(anchors, width), Block(candidates, width)
    positives = left.table.column("positives").to_pylist()
    ranks = max(map(len, positives), default=0)
    ids, goals = np.zeros((2, len(left.ids), ranks), np.int64)
    for i, own in enumerate(positives):
        for j, positive in enumerate(own):
            ids[i, j], goals[i, j] = positive["vec_id"], positive["score"]
    counts = np.array(list(map(len, positives)), np.int64)
    best = [Best(len(left.ids), size) for _ in range(ranks)]
    for rows in left.parts(np.arange(len(left.ids)), TILE[0]):
        for columns in right.parts(np.arange(len(right.ids)), TILE[1]):
            scores = multiply(left.vectors[rows], right.vectors[columns].T)
            scores[left.labels[rows][:, None] == right.labels[columns]] = NONE
            for j in range(ranks):
                has = counts[rows] > j
                goal, part = goals[rows[has], j][:, None], scores[has]
                inside = (100 * part >= least * goal) & (100 * part <= most * goal) & (part != NONE)
                best[j].add(rows[has], np.where(inside, part, NONE), right.ids[columns])
    found = [pa.table({"anchor_id": left.ids[b.rows], "positive_id": ids[b.rows, j], "positive_score": goals[b.rows, j],
                       "vec_id": b.ids, "score": b.scores}) for j, b in enumerate(best)]
    return pa.concat_tables(found) if found else pa.table(
        {c: np.zeros(0, np.int64) for c in ("anchor_id", "positive_id", "positive_score", "vec_id", "score")})


def _integers(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    """Vectors as scaled whole numbers; those with a null or non-finite component go."""
    for batch in batches:
        ids, labels, out = [], [], []
        vectors = batch.column("vector")
        at = vectors.offsets.to_numpy()
        values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)  # null gives NaN
        with np.errstate(over="ignore"):
            values = np.floor(scale * values)
        finite = np.concatenate(([0], np.cumsum(np.isfinite(values))))
        whole = np.flatnonzero(finite[at[1:]] - finite[at[:-1]] == np.diff(at))
        for i in whole:
            vector = values[at[i]:at[i + 1]]
            if len(vector) and np.dot(vector, vector) >= 1 << 55:
                raise OverflowError("a vector is too long for exact scores: its squared length must stay below 2**55")
            out.append(vector.astype("<i4").tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(whole)),
                                          batch.column("label").take(pa.array(whole)), pa.array(out, pa.binary())],
                                         ["vec_id", "label", "vector"])


def _every(name: str, count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)


def _dealt(count: int) -> Column:
    """A block for each row, by its id, so that repeated ids meet."""
    return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST_SHARE, most: int = MOST_SHARE, scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, label, embedding``; ``is_anchor`` says by ``vec_id`` which rows are searched
    for. Components count as ``floor(scale * x)``. An anchor's positives are the ``positives`` best other rows
    of its label; for each of them come the ``negatives`` best rows of other labels whose score is
    ``least`` to ``most`` percent of the positive's. Equal scores are ordered by id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part. Of
    rows that repeat an id, the one with the smallest label and vector counts. A shorter vector
    counts as ending in zeros. Other columns are ignored; an empty table, or one without anchors, gives no
    rows. Vectors whose squared length reaches 2**55 after scaling are refused with an error.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector")).dropna()
    rows = materialize(rows.mapInArrow(lambda b: _integers(b, scale), "vec_id long, label long, vector binary"),
                       "hard_negatives")
    sizes = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if(is_anchor).alias("anchors")).first()
    tasks = 4 * spark.sparkContext.defaultParallelism
    per_block = min(CANDIDATE_ROWS, max(TILE[1], sizes["all"] // tasks))
    blocks, groups = sizes["all"] // per_block + 1, sizes["anchors"] // ANCHOR_ROWS + 1
    candidates = rows.select("*", _dealt(blocks).alias("block"), _every("group", groups)).groupBy("group", "block")

    def against_all(anchors: DataFrame, function, schema: str) -> DataFrame:
        dealt = anchors.select("*", _dealt(groups).alias("group"), _every("block", blocks))
        return dealt.groupBy("group", "block").cogroup(candidates).applyInArrow(function, schema)

    def first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    anchors = materialize(rows.where(is_anchor), "hard_negatives")
    near = against_all(anchors, lambda a, c: _positives(a.drop(["group", "block"]), c, positives),
                       "anchor_id long, vec_id long, score long")
    near = first(near, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id"), F.col("score"))).alias("positives"))
    far = against_all(anchors.join(materialize(near, "hard_negatives"), "vec_id"),
                      lambda a, c: _negatives(a.drop(["group", "block"]), c, negatives, least, most),
                      "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    return first(far, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
