"""Incremental versions of the call-outcome, purchase, dedupe and tally jobs (Structured Streaming).

Sources are folders where files land (Parquet with the declared schema). Every query keeps its
progress and state in a checkpoint folder, so a restart after a stop neither loses nor repeats
rows.

* Keyed minimums (best outcome, first purchase) and counts (run tally) are streaming aggregates in
  ``update`` mode. Each micro-batch's changed keys are appended to a change log (``changes/``),
  one partition per batch id, written with dynamic overwrite: a replayed batch replaces its own
  partition. Because a minimum only falls and a count only grows, the current value of a key is
  the minimum (or largest count) over its change rows. Every ``snapshot_every`` batches the writer
  also stores the current values up to that batch (``snapshots/upto=N``), so readers combine the
  latest complete snapshot with the few batches after it instead of the whole history.
* Deduplication keeps every seen id in state (no watermark: repeats may arrive far apart), and
  the Parquet file sink commits each batch once through its metadata log.

Late rows need no watermark here: state is keyed by month (or process), not by event-time
window, and is kept until the key is dropped by the operator. It lies on disk, in the RocksDB
state store, with a bounded part in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardinal.functions.columns import code_is, month_of_day
from cardinal.plans.campaign_results import OUTCOME_COLUMNS, best_outcomes, qualifying_purchases
from cardinal.session import list_subdirs, path_exists
from cardinal.sources.tables import SCHEMAS

OUTCOME_KEYS = ["month_key", "provider", "customer_id"]
# Batches between snapshots of the current values.
SNAPSHOT_EVERY = 10


def landing_stream(spark: SparkSession, landing: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``landing`` with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _latest_snapshot(spark: SparkSession, sink: str) -> int:
    """Batch id of the newest complete snapshot (one with its success marker), or -1."""
    done = []
    for name in list_subdirs(spark, f"{sink}/snapshots"):
        if name.startswith("upto=") and path_exists(spark, f"{sink}/snapshots/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return max(done, default=-1)


def current_values(spark: SparkSession, sink: str, keys: Sequence[str], value: str, how: str = "min",
                   upto: int | None = None) -> DataFrame:
    """Current value per key: the latest snapshot and the change rows after it, reduced by
    minimum (or maximum). ``upto`` stops at that batch id."""
    snap = _latest_snapshot(spark, sink)
    changes = spark.read.parquet(f"{sink}/changes").where(F.col("batch_id") > snap)
    if upto is not None:
        changes = changes.where(F.col("batch_id") <= upto)
    rows = changes.select(*keys, value)
    if snap >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{sink}/snapshots/upto={snap}").select(*keys, value))
    agg = F.min(value) if how == "min" else F.max(value)
    return rows.groupBy(*keys).agg(agg.alias(value))


def _change_log_writer(sink: str, keys: Sequence[str], value: str, how: str, snapshot_every: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").partitionBy("batch_id").parquet(f"{sink}/changes"))
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            current_values(spark, sink, keys, value, how, upto=batch_id).write.mode("overwrite").parquet(
                f"{sink}/snapshots/upto={batch_id}")
    return write


# Every key is kept for good, so the keys lie on disk and each executor holds a bounded part in memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; a started query keeps them."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(df: DataFrame, checkpoint: str, available_now: bool, **sink) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if "foreach_batch" in sink:
        writer = writer.outputMode(sink.get("mode", "update")).foreachBatch(sink["foreach_batch"])
    else:
        writer = writer.outputMode("append").format("parquet").option("path", sink["path"])
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _settings(df.sparkSession, STATE_ON_DISK):
        return writer.start()


# ----------------------------------------------------------------------------------------------
# Best call outcome per month, provider and customer

def call_outcome_updates(calls: DataFrame, codes: DataFrame, kind: str = "INACTIVE") -> DataFrame:
    """Running best outcome per (month, provider, customer); unknown codes and null providers ignored."""
    scoped = calls.where(code_is("campaign_kind", kind) & F.col("provider").isNotNull())
    best = best_outcomes(scoped, codes, ["month_key", "provider", "customer_id"])
    return best.select("month_key", "provider", "customer_id",
                       F.struct(*OUTCOME_COLUMNS).alias("best"))


def start_call_outcome_stream(spark: SparkSession, landing: str, codes: DataFrame, sink: str, checkpoint: str,
                              files_per_batch: int | None = None, available_now: bool = True,
                              snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    updates = call_outcome_updates(landing_stream(spark, landing, "call_feedback", files_per_batch), codes)
    writer = _change_log_writer(sink, OUTCOME_KEYS, "best", "min", snapshot_every)
    return _start(updates, checkpoint, available_now, foreach_batch=writer)


def read_call_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    cur = current_values(spark, sink, OUTCOME_KEYS, "best")
    return cur.select("month_key", "provider", "customer_id", *[F.col(f"best.{c}").alias(c) for c in OUTCOME_COLUMNS])


# ----------------------------------------------------------------------------------------------
# First qualifying purchase per customer and calendar month

def first_purchase_updates(movements: DataFrame) -> DataFrame:
    buys = qualifying_purchases(movements).withColumn("month", month_of_day("day_key"))
    return buys.groupBy("customer_id", "month").agg(
        F.min(F.struct(F.col("day_key").alias("purchase_day"), F.col("amount"))).alias("first"))


def start_first_purchase_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                files_per_batch: int | None = None, available_now: bool = True,
                                snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    updates = first_purchase_updates(landing_stream(spark, landing, "card_movements", files_per_batch))
    writer = _change_log_writer(sink, ["customer_id", "month"], "first", "min", snapshot_every)
    return _start(updates, checkpoint, available_now, foreach_batch=writer)


def read_first_purchases(spark: SparkSession, sink: str) -> DataFrame:
    cur = current_values(spark, sink, ["customer_id", "month"], "first")
    return cur.select("customer_id", "month", "first.purchase_day", "first.amount")


# ----------------------------------------------------------------------------------------------
# Each movement once

def start_movement_dedupe_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                 files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    once = landing_stream(spark, landing, "card_movements", files_per_batch).dropDuplicates(["movement_id"])
    return _start(once, checkpoint, available_now, path=sink)


# ----------------------------------------------------------------------------------------------
# Calls with their labels, each call once

def labelled_calls(calls: DataFrame, codes: DataFrame) -> DataFrame:
    labels = codes.select(F.col("code").alias("_code"), "result", "reason", "subreason")
    once = calls.dropDuplicates(["call_id"])
    j = once.join(labels, F.col("feedback_code") == F.col("_code"), "left")
    return j.select("call_id", "customer_id", "month_key", "feedback_code",
                    F.col("_code").isNotNull().alias("known"), "result", "reason", "subreason")


def start_call_label_stream(spark: SparkSession, landing: str, codes: DataFrame, sink: str, checkpoint: str,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    out = labelled_calls(landing_stream(spark, landing, "call_feedback", files_per_batch), codes)
    return _start(out, checkpoint, available_now, path=sink)


# ----------------------------------------------------------------------------------------------
# Run tally per process

def run_tally_updates(log: DataFrame) -> DataFrame:
    ok = F.lower(F.trim(F.col("status"))) == "success"
    return log.groupBy("process_id").agg(F.struct(F.count(F.lit(1)).alias("runs"),
                                                  F.count_if(ok).alias("successes")).alias("tally"))


def start_run_tally_stream(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                           files_per_batch: int | None = None, available_now: bool = True,
                           snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    updates = run_tally_updates(landing_stream(spark, landing, "run_log", files_per_batch))
    writer = _change_log_writer(sink, ["process_id"], "tally", "max", snapshot_every)
    return _start(updates, checkpoint, available_now, foreach_batch=writer)


def read_run_tally(spark: SparkSession, sink: str) -> DataFrame:
    cur = current_values(spark, sink, ["process_id"], "tally", how="max")
    return cur.select("process_id", "tally.successes", "tally.runs")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything that has landed, then stop it."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
