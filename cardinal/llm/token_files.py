"""Token ids of documents as compact files, ordered by document.

Ids are numbered anew by how often they occur, so the commonest 256 take one byte. Each number is
stored in one to four bytes, and its length in two bits of a separate control stream, four lengths to
a byte. A reader looks up each control byte in a table of the four lengths and gathers all numbers
of a document at once, without a branch for each id.

The files are Parquet files whose names sort like their documents: one row for each document with
``control`` and ``data``, and the frequency order in a table of its own beside them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.llm.encoders import encoder, tokenizer_path
from cardinal.llm.texts import slices
from cardinal.session import materialize, new_run_dir
from cardinal.sources.tables import read_table

END = 1
#: For each control byte, the lengths of its four numbers.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def _places(counts: np.ndarray) -> np.ndarray:
    """Where each number's length stands when every row begins with a new control byte."""
    groups = -(-counts // 4)
    return np.arange(counts.sum()) + np.repeat(4 * (np.cumsum(groups) - groups) - (np.cumsum(counts) - counts), counts)


def pack(numbers: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control and data bytes of rows of unsigned 32-bit numbers, given in a row with the count of each."""
    lengths = np.ones(len(numbers), np.uint8)
    for most in (0xFF, 0xFFFF, 0xFFFFFF):
        lengths += numbers > most
    groups = -(-counts // 4)
    codes = np.zeros(4 * groups.sum(), np.uint8)
    codes[_places(counts)] = lengths - 1
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    parts = numbers.astype("<u4").view(np.uint8).reshape(-1, 4)
    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    return (_binary(control, np.concatenate(([0], np.cumsum(groups)))),
            _binary(parts[np.arange(4) < lengths[:, None]], ends[np.concatenate(([0], np.cumsum(counts)))]))


def unpack(control: bytes, data: bytes, counts: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` stored, from the joined bytes of its rows."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[_places(counts)]
    parts = np.zeros((len(lengths), 4), np.uint8)
    parts[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return parts.view("<u4").reshape(-1)


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A column of byte strings that lie in a row between the ``bounds``."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)])


def _tokenised(batches: Iterator[pa.RecordBatch], vocabulary: str, end: int, kind: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text")):
            ids, bounds = encoder(vocabulary).encode(texts)
            ids = np.insert(ids, bounds[1:], end).astype(kind)
            bounds = bounds + np.arange(texts.count + 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[first:first + texts.count], pa.array(np.diff(bounds)),
                 _binary(ids, bounds * ids.itemsize)],
                ["doc_id", "n_tokens", "ids"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a few hundred documents."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            yield batch.slice(at, 500)


def _joined(part: pa.RecordBatch, column: str) -> bytes:
    return b"".join(part.column(column).to_pylist())


def _uses(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for part in _parts(batches):
        counts = np.bincount(np.frombuffer(_joined(part, "ids"), kind), minlength=len(total))
        counts[:len(total)] += total
        total = counts
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "uses"])


def _packed(batches: Iterator[pa.RecordBatch], kind: str, rank: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        ids = np.frombuffer(_joined(part, "ids"), kind)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("n_tokens"), *pack(rank[ids], part.column("n_tokens").to_numpy())],
            ["doc_id", "n_tokens", "control", "data"])


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end: int = END) -> None:
    """Encode every row of ``docs(doc_id, text)`` and write its ids to new folders under ``path``.

    Each document's ids are the tokenizer's own for the whole text, then ``end``; a null text has
    only ``end``. ``path/ids`` holds the documents in ascending ``doc_id`` order (null first, repeated
    rows side by side), ``path/order`` the ids from the most to the least frequent. Other columns are
    ignored, and an empty table gives empty files.
    """
    spark = docs.sparkSession
    kind = "<u2" if max(encoder(vocabulary).size, end + 1) <= 1 << 16 else "<u4"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    plain = materialize(texts.mapInArrow(lambda b: _tokenised(b, vocabulary, end, kind),
                                         "doc_id long, n_tokens long, ids binary"), "token_files")
    uses = plain.select("ids").mapInArrow(lambda b: _uses(b, kind), "id long, uses long") \
        .groupBy("id").agg(F.sum("uses").alias("uses"))
    order = [r.id for r in uses.orderBy(F.desc("uses"), "id").collect()]  # at most the vocabulary's size
    spark.createDataFrame([(order,)], "ids array<long>").write.parquet(f"{path}/order")
    rank = np.zeros(max(order, default=0) + 1, np.uint32)
    rank[order] = np.arange(len(order))
    plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id") \
        .mapInArrow(lambda b: _packed(b, kind, rank), "doc_id long, n_tokens long, control binary, data binary") \
        .write.parquet(f"{path}/ids")


def _decoded(batches: Iterator[pa.RecordBatch], order: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in _parts(batches):
        counts = part.column("n_tokens").to_numpy()
        ids = memoryview(order[unpack(_joined(part, "control"), _joined(part, "data"), counts)]).cast("B")
        ends = (4 * np.cumsum(counts)).tolist()
        sums = [zlib.crc32(ids[begin:end]) for begin, end in zip([0, *ends], ends)]
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("file", "place", "doc_id", "n_tokens")), pa.array(sums, pa.int64())],
            ["file", "place", "doc_id", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, decoded from the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    little-endian unsigned 32-bit integers.
    """
    order = np.array(spark.read.parquet(f"{path}/order").first().ids, "<u4")
    files = spark.read.parquet(f"{path}/ids").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"), "*")
    rows = materialize(files.mapInArrow(
        lambda b: _decoded(b, order), "file string, place long, doc_id long, n_tokens long, ids_crc32 long"),
        "token_files")
    before = (Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"))
    offsets = files.select("file", F.coalesce(F.sum("total").over(
        Window.orderBy(F.asc_nulls_first("least")).rowsBetween(*before)), F.lit(0)).alias("offset"))
    inside = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("place").rowsBetween(*before))
    return rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(offsets, "file") \
        .select("doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents and read them back."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_token_files(spark, path)
