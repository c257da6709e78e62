"""Token counts of documents, kept in a cache so that no text is ever encoded twice.

The cache is a Parquet folder of ``content, tokenizer, n_tokens``: a digest of the text, a digest of
the vocabulary file and the count. A run joins its documents to it, encodes one copy of each text
that the cache lacks and appends those counts. A new vocabulary version has another digest, so old
counts are never mistaken for it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.llm.encoders import encoder, tokenizer_path
from cardinal.llm.texts import slices
from cardinal.operators.sinks import read_or_empty
from cardinal.session import materialize, new_run_dir
from cardinal.sources.tables import read_table

CONTEXT = 1024
CACHE = T.StructType([T.StructField("content", T.BinaryType()), T.StructField("tokenizer", T.StringType()),
                      T.StructField("n_tokens", T.LongType())])


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch.column("text"), 4 << 20):
            _, bounds = encoder(vocabulary).encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("content")[first:first + texts.count], pa.array(np.diff(bounds))], ["content", "n_tokens"])


def count_tokens(docs: DataFrame, vocabulary: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs(doc_id, text)``.

    Counts are the tokenizer's own for the whole text, without begin or end tokens; a null text counts
    as empty. ``vocabulary`` is a file every worker can read, ``cache`` a folder that is created if it
    is missing. The digest covers the text's exact bytes, since any change can alter the tokens.
    Documents with equal texts all get a row, and only the one with the smallest ``doc_id`` is encoded
    (all its rows, should it be repeated); other columns are ignored; an empty table gives no rows. A run that is stopped leaves no partial entries, and an entry written by two
    runs at once counts once.
    """
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    digests = materialize(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                                       F.unhex(F.sha2("text", 256)).alias("content")), "token_counts")

    def known() -> DataFrame:
        return read_or_empty(spark, cache, CACHE).where(F.col("tokenizer") == version) \
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    missing = digests.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(known(), "content", "left_anti")
    one_each = texts.withColumn("digest", F.unhex(F.sha2("text", 256))) \
        .join(missing, (F.coalesce(texts.doc_id, F.lit(-1)) == F.coalesce(missing.doc_id, F.lit(-1)))
              & (F.col("digest") == missing.content)).select("content", "text")
    one_each.mapInArrow(lambda b: _encoded(b, vocabulary), "content binary, n_tokens long") \
        .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)
    return digests.join(known(), "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, starting from an empty cache."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_path("byte_bpe_50k.json"),
                        new_run_dir(spark, "token_cache"))
