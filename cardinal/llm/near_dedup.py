"""Near-duplicate documents: groups of texts whose word shingles overlap by 75 % or more.

Each document's distinct five-word shingles are summarised by SetSketch registers. Bands of equal
registers make candidates, register counts rule out those that are surely too different, and the
full shingle sets decide. Documents linked directly or through others form one component.

Work stays linear where groups of copies are large: documents with the same shingle set are one
class from the start; in each band, members are compared with the band's smallest document, and only
where that leaves several components in a band are its members compared with each other, block by
block inside a task, so no pair is ever a row unless it is a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.llm.setsketch import BAND, REGISTERS, bands, rejects, sketch
from cardinal.llm.texts import slices
from cardinal.operators.graph import connected_components
from cardinal.session import materialize
from cardinal.sources.tables import read_table

WIDTH = 5
PERCENT = 75
BLOCK_SHINGLES = 1_000_000  # of the documents in one block; a task compares two blocks at a time
BLOCK_DOCUMENTS = 2000


def _sketches(batches: Iterator[pa.RecordBatch], keep_sets: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            sizes, digests, registers, sets = [], [], [], []
            for elements in texts.shingle_sets(WIDTH):
                sizes.append(len(elements))
                digests.append(hashlib.blake2b(elements.tobytes(), digest_size=16).digest())
                registers.append(sketch(elements).tobytes() if len(elements) else None)
                sets.append(elements.tobytes() if keep_sets else None)
            columns = [batch.column("doc_id")[first:first + len(sizes)], pa.array(sizes, pa.int64()),
                       pa.array(digests, pa.binary()), pa.array(registers, pa.binary())]
            names = ["doc_id", "n_shingles", "digest", "registers"]
            if keep_sets:
                columns, names = [*columns, pa.array(sets, pa.binary())], [*names, "shingles"]
            yield pa.RecordBatch.from_arrays(columns, names)


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = [bands(np.frombuffer(r, np.uint16)) for r in batch.column("registers").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys) if keys else np.empty(0, np.int64)),
             pa.array(np.repeat(batch.column("doc_id").to_numpy(), REGISTERS // BAND))], ["band", "doc_id"])


def _linked(shared: int | np.ndarray, left, right) -> bool | np.ndarray:
    return 100 * shared >= PERCENT * (left + right - shared)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs that are links: first by the likelihood of their registers, then on the full sets."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            rows = {name: part.column(name) for name in part.schema.names}
            registers = [np.frombuffer(b"".join(rows[r].to_pylist()), np.uint16).reshape(-1, REGISTERS)
                         for r in ("registers_a", "registers_b")]
            sizes = rows["n_a"].to_numpy(), rows["n_b"].to_numpy()
            keep = ~rejects(*registers, sizes, PERCENT / 100)
            for i in np.flatnonzero(keep):
                a, b = (np.frombuffer(rows[s][int(i)].as_buffer(), np.uint64) for s in ("set_a", "set_b"))
                keep[i] = _linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
            yield pa.RecordBatch.from_arrays([rows["a"], rows["b"]], ["a", "b"]).filter(pa.array(keep))


def _block_links(block: pa.Table) -> pa.Table:
    """Links between documents of different components in one block, one for each pair of components.

    Shared shingles of all documents with each other are counted as a product of 0/1 matrices, a
    few thousand shingles at a time; a shingle that only one document has needs no column.
    """
    ids, parts = block.column("doc_id").to_numpy(), block.column("component").to_numpy()
    sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.cumsum(counts > 1) - 1
    owner, column = owner[counts[column] > 1], common[column[counts[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        i, j = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[i:j], column[i:j] - start] = 1
        shared += has @ has.T
    a = b = np.empty(0, np.int64)
    for start in range(0, len(sets), 256):  # the 64-bit sums are made for some rows at a time
        rows = slice(start, start + 256)
        i, j = np.nonzero(_linked(shared[rows].astype(np.int64), sizes[rows, None], sizes) & (parts[rows, None] < parts))
        a, b = np.append(a, i + start), np.append(b, j)
        _, one = np.unique(np.stack([parts[a], parts[b]]), axis=1, return_index=True)
        a, b = a[one], b[one]
    return pa.table({"a": ids[a], "b": ids[b]}, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept, class_id`` for every row of ``docs(doc_id, text)``.

    * ``n_shingles``: distinct five-word shingles, A-Z folded; a shorter text has one, its whole
      sequence; a text without words or a null text has none and is linked with nothing;
    * ``component_id``: the smallest ``doc_id`` reachable over links, its own included;
    * ``kept``: whether the row is that document; ``class_id``: the smallest one with the same set.

    Two documents are linked if their sets' intersection is at least 75 % of their union. Rows that
    repeat a ``doc_id`` each get a row; a null ``doc_id`` counts as a document linked with nothing.
    Other columns are ignored. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_shingles long, digest binary, registers binary"
    sketches = materialize(texts.mapInArrow(lambda b: _sketches(b, False), schema), "near_dedup")
    full = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = materialize(full.groupBy("digest").agg(F.min("doc_id").alias("class_id")), "near_dedup")

    leaders = full.join(classes.select(F.col("class_id").alias("doc_id"), F.col("digest").alias("own")), "doc_id") \
        .where("digest = own").dropDuplicates(["doc_id"]).select("doc_id", "registers")
    banded = leaders.mapInArrow(_band_keys, "band long, doc_id long")
    several = banded.groupBy("band").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")) \
        .where("pivot != last").drop("last")
    members = materialize(banded.join(several, "band"), "near_dedup")

    wanted = members.select("doc_id").distinct()
    sets = materialize(
        texts.join(wanted, "doc_id").mapInArrow(lambda b: _sketches(b, True), f"{schema}, shingles binary")
        .join(classes.select("digest", F.col("class_id").alias("doc_id")), ["digest", "doc_id"])
        .select("doc_id", "n_shingles", "registers", "shingles"), "near_dedup")
    side = {s: sets.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"n_{s}"),
                           F.col("registers").alias(f"registers_{s}"), F.col("shingles").alias(f"set_{s}"))
            for s in "ab"}
    pairs = members.where("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = materialize(pairs.join(side["a"], "a").join(side["b"], "b").mapInArrow(_verified, "a long, b long"),
                        "near_dedup")
    found = connected_components(links, "a", "b")

    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .withColumn("component", F.coalesce("component", "doc_id")) \
        .join(sets.select("doc_id", "n_shingles"), "doc_id")
    mixed = placed.groupBy("band").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("rows"),
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_DOCUMENTS)).cast("int").alias("blocks"),
    ).where("low != high and rows > 2").select("band", "blocks")
    own = F.pmod(F.hash("doc_id"), F.col("blocks"))
    blocks = placed.join(mixed, "band").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "component")
    more = blocks.join(sets.select("doc_id", "shingles"), "doc_id") \
        .groupBy("band", "i", "j").applyInArrow(_block_links, "a long, b long")
    joined = connected_components(links.unionByName(materialize(more.distinct(), "near_dedup")), "a", "b")

    component = F.coalesce("component", "class_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", F.when(F.expr("n_shingles > 0 and doc_id is not null"),
                                                          F.col("digest")).alias("digest")) \
        .join(classes, "digest", "left") \
        .join(joined.withColumnRenamed("node", "class_id"), "class_id", "left") \
        .select("doc_id", "n_shingles", component.alias("component_id"),
                F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
                F.coalesce("class_id", "doc_id").alias("class_id"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
