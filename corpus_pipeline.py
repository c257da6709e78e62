"""Training corpus from raw documents: judged, deduplicated, decontaminated, mixed and encoded.

Each stage takes ``(spark, docs, root)`` and works on all that the stage before it kept; ``root`` holds
the benchmark table. All but the last return the columns of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.llm.decontaminate import benchmark_leaks
from cardinal.llm.encoders import tokenizer_path
from cardinal.llm.mixing import mix_sources, with_domain
from cardinal.llm.near_dedup import near_duplicates
from cardinal.llm.quality import quality_rules
from cardinal.llm.token_files import read_token_files, write_token_files
from cardinal.session import materialize, new_run_dir
from cardinal.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones; those without an id stay."""
    return docs.join(materialize(rejected.select("doc_id").distinct(), "corpus"), "doc_id", "left_anti").select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, quality_rules(docs, tokenizer_path("piece_bpe_32k.model")).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group stays, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return _without(docs, benchmark_leaks(docs, read_table(spark, root, "benchmark")))


def mix_to_shares(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Languages in their target shares: scarce ones repeat, and every document stays at least once."""
    uses = mix_sources(with_domain(docs), shares={"lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}})
    times = materialize(uses.groupBy("doc_id").agg((F.max("epoch") + 1).alias("_times")), "corpus")
    return docs.join(times, docs.doc_id.eqNullSafe(times.doc_id)).select(
        *(docs[c] for c in docs.columns), F.explode(F.sequence(F.lit(1), "_times")).alias("_use")).drop("_use")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token files of the corpus, and where each document lies in them."""
    path = new_run_dir(spark, "corpus")
    write_token_files(docs, tokenizer_path("word_bpe_49k.json"), path)
    return read_token_files(spark, path)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_shares),
    ("token files", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, root), "corpus")
    return STAGES[-1][1](spark, docs, root)
