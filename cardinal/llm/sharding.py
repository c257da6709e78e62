"""Stable shards of documents by jump consistent hashing.

A document's key alone decides, for every number of shards, where it goes: starting at shard 0 it
jumps ahead to ever later shards, and it stays in the last one below the number of shards. With one
more shard a document therefore either stays or moves into the new shard, and no table of hash
ranges has to be kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.session import materialize, new_run_dir
from cardinal.sources.tables import read_table


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of a key among ``shards`` shards.

    From shard b the next jump goes to ``floor((b + 1) / r)``, where r in (0, 1] is drawn from the key
    and b. At most ``shards`` jumps stay below ``shards``.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 33) + 1) / F.lit(2.0**31)
        ahead = F.floor((state["next"] + 1) / draw).cast("long")
        moves = state["next"] < shards
        return F.struct(F.when(moves, state["next"]).otherwise(state["at"]).alias("at"),
                        F.when(moves, ahead).otherwise(state["next"]).alias("next"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda state: state["at"].cast("int"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs(doc_id, text)`` to ``path/shard=N``, straight from the tasks that read them.

    ``doc_id`` decides the shard (null counts as a key of its own); ``grown_shard`` is the row's shard if
    there were one more. Null texts stay null, repeated rows go to one shard, other columns are not
    written, and an empty table writes an empty folder.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1))
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                jump_shard(key, shards + 1).alias("grown_shard"), jump_shard(key, shards).alias("shard")) \
        .write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, text, grown_shard, shard, slot`` as written: slots number a shard's rows from 0.

    A slot is the row's place in its file after the rows of the shard's files before it, so numbering
    moves no text and needs only the files' row counts.
    """
    rows = spark.read.schema("doc_id long, text string, grown_shard int, shard int").parquet(path).select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("place"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").count().select(
        "shard", "file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    return rows.join(materialize(files, "shards"), ["shard", "file"]).select(
        "doc_id", "text", "grown_shard", "shard", (F.col("offset") + F.col("place")).alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 8) -> DataFrame:
    """Write all documents to eight shards and describe what the shards hold.

    ``size`` is the text's UTF-8 bytes plus 1, ``text_crc32`` the checksum of those bytes, ``law`` how
    shards are chosen.
    """
    path = new_run_dir(spark, "shards")
    write_shards(read_table(spark, root, "documents"), shards, path)
    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, path).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")
