"""Current consent master: one row per document, kept by merging new consent rows.

Documents are dealt into buckets by a hash, and each bucket is a folder of its own. A merge reads the buckets
that new rows fall into and writes a new version of those that change; all others stay as they are. A small file
for each merge says which version of each bucket is current, so a merge that stops midway changes nothing and
merging the same rows again is a no-op.

The surviving row per document has the latest ``updated_at``; on equal times a flag other than ``y`` beats ``y``
(withdrawals win), then the smallest flag text (null first), then the smallest source system.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.functions.columns import code_is
from cardinal.operators.relational import first_per_key
from cardinal.session import list_files, materialize, new_run_dir, write_text
from cardinal.sources.tables import SCHEMAS, Tables

MASTER_COLUMNS = ["doc_type", "doc_number", "consent_flag", "updated_at", "source_system"]


def latest_consent(rows: DataFrame) -> DataFrame:
    """One row per exact (doc_type, doc_number): the latest change wins."""
    is_y = F.coalesce(code_is("consent_flag", "y"), F.lit(False)).cast("int")
    order = [F.col("updated_at").desc_nulls_last(), is_y.asc(), F.col("consent_flag").asc_nulls_first(),
             F.col("source_system").asc_nulls_first()]
    return first_per_key(rows.select(*MASTER_COLUMNS), ["doc_type", "doc_number"], order)


class ConsentMaster:
    """The consent master under ``root``.

    ``buckets`` is fixed by the first merge; take enough that one bucket is a file of some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets

    def version(self) -> int:
        """How many merges have changed the master."""
        return max((int(name.split(".")[0]) for name in list_files(self.spark, f"{self.root}/merges") if name.endswith(".json")), default=0)

    def _current(self) -> dict[int, int]:
        """The current version of each bucket that has rows."""
        version = self.version()
        if not version:
            return {}
        merge = self.spark.read.schema("buckets int, versions map<string,int>").json(f"{self.root}/merges/{version:08d}.json").first()
        self.buckets = merge.buckets
        return {int(bucket): version for bucket, version in merge.versions.items()}

    def _read(self, versions: dict[int, int]) -> DataFrame:
        if not versions:
            return self.spark.createDataFrame([], SCHEMAS["contact_consent"]).select(*MASTER_COLUMNS)
        folders = [f"{self.root}/version={version}/bucket={bucket}" for bucket, version in versions.items()]
        return self.spark.read.schema(SCHEMAS["contact_consent"]).parquet(*folders).select(*MASTER_COLUMNS)

    def current(self) -> DataFrame:
        return self._read(self._current())

    def merge(self, updates: DataFrame) -> int:
        """Merge ``updates`` into the master; returns the number of buckets that changed.

        Of two merges at the same time the later one fails and can be run again.
        """
        versions, version = self._current(), self.version() + 1
        bucket = F.pmod(F.xxhash64("doc_type", "doc_number"), F.lit(self.buckets)).cast("int").alias("bucket")
        touched = {r.bucket for r in updates.select(bucket).distinct().collect()}
        current = self._read({b: v for b, v in versions.items() if b in touched})
        merged = materialize(latest_consent(current.unionByName(updates.select(*MASTER_COLUMNS))).select("*", bucket), "consent")
        # The merged rows cover every document of the current ones, so only rows that are new can differ.
        changed = [r.bucket for r in merged.exceptAll(current.select("*", bucket)).select("bucket").distinct().collect()]
        if changed:
            merged.where(F.col("bucket").isin(changed)).hint("rebalance", "bucket") \
                .write.mode("errorifexists").partitionBy("bucket").parquet(f"{self.root}/version={version}")
            versions = {**versions, **dict.fromkeys(changed, version)}
            write_text(self.spark, f"{self.root}/merges/{version:08d}.json",
                       json.dumps({"buckets": self.buckets, "versions": versions}))
        return len(changed)


def run_consent_master_upsert(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge every consent row into a new master, merge them again (a no-op), return the master."""
    master = ConsentMaster(spark, f"{out_dir or new_run_dir(spark, 'consent_master')}/master")
    rows = Tables(spark, root)["contact_consent"]
    master.merge(rows)
    master.merge(rows)
    return master.current()


# The same result in plain SQL (DuckDB dialect); the tests compare the plan with it.

CONSENT_MASTER_SQL = """
SELECT doc_type, doc_number, consent_flag, updated_at, source_system FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_type, doc_number ORDER BY updated_at DESC NULLS LAST,
    CASE WHEN lower(rtrim(consent_flag)) = 'y' THEN 1 ELSE 0 END, consent_flag NULLS FIRST,
    source_system NULLS FIRST) AS rn
  FROM contact_consent) WHERE rn = 1
"""
