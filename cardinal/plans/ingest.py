"""Ingest of raw call outcomes and card movements: each record once, classified, with the bad
ones kept apart in a quarantine table.

Loads repeat records as identical copies (equal id means equal row), so deduplication is a
``distinct`` over the projected columns: a hash aggregate with map-side partial aggregation, so
a record repeated millions of times costs one row per task before the shuffle, and columns the
output does not carry (free-text notes, merchant names) never enter the shuffle.
Clean and quarantined rows are written in one pass, partitioned by zone and month. A rerun puts a new
version of all partitions in place of the old one, so no record lands twice, even if its zone changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.functions.columns import month_of_day
from cardinal.operators.sinks import replace_partitions
from cardinal.session import new_run_dir
from cardinal.sources.tables import Tables

MOVEMENT_COLUMNS = ["movement_id", "customer_id", "day_key", "month_key", "posted_at", "amount", "category",
                    "business"]


def classify_calls(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """One row per call: ``unknown_code`` (null or absent code), else ``late`` (filed under another
    month than the call's day), else ``ok``. Kind and provider are upper-cased and trimmed."""
    once = calls.select("call_id", "customer_id", "day_key", "month_key", "feedback_code", "campaign_kind",
                        "provider", "called_at", "loaded_at").distinct()
    known = codes.select(F.col("code").alias("_code")).distinct()
    j = once.join(known, F.col("feedback_code") == F.col("_code"), "left")
    status = (F.when(F.col("_code").isNull(), F.lit("unknown_code"))
              .when(month_of_day("day_key") != F.col("month_key"), F.lit("late"))
              .otherwise(F.lit("ok")))
    return j.select(
        "call_id", "customer_id", "day_key", "month_key", "feedback_code",
        F.upper(F.trim("campaign_kind")).alias("campaign_kind"), F.upper(F.trim("provider")).alias("provider"),
        "called_at", "loaded_at", status.alias("status"),
    )


def classify_movements(movements: DataFrame) -> DataFrame:
    """One row per movement: ``invalid`` (null amount or category), else ``late_booked`` (booked in
    another month than its day), else ``ok``. Business codes lose surrounding spaces."""
    once = movements.select(*MOVEMENT_COLUMNS).distinct()
    status = (F.when(F.col("amount").isNull() | F.col("category").isNull(), F.lit("invalid"))
              .when(F.col("month_key") != month_of_day("day_key"), F.lit("late_booked"))
              .otherwise(F.lit("ok")))
    return once.select("movement_id", "customer_id", "day_key", "month_key", "posted_at", "amount", "category",
                       F.trim("business").alias("business"), status.alias("status"))


def write_classified(df: DataFrame, folder: str, bad: list[str]) -> int:
    """Write every row once, in one pass: good rows under ``folder/zone=clean`` and bad ones under
    ``folder/zone=quarantine``, each partitioned by month, in place of an earlier load."""
    zoned = df.withColumn("zone", F.when(F.col("status").isin(*bad), F.lit("quarantine")).otherwise(F.lit("clean")))
    return replace_partitions(zoned, folder, ["zone", "month_key"], ["zone="])


def read_classified(df: DataFrame, folder: str) -> DataFrame:
    """The written rows of ``df``, clean and quarantined (the clean table alone is ``folder/zone=clean``)."""
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def late_bookings(movements: DataFrame) -> DataFrame:
    """Movements booked in another month than they happened, once each, with months late."""
    from cardinal.functions.columns import months_index

    late = movements.where(F.col("month_key") != month_of_day("day_key")).select(
        "movement_id", "customer_id", "day_key", "month_key").distinct()
    return late.select("movement_id", "customer_id", "day_key", "month_key",
                       (months_index("month_key") - months_index(month_of_day("day_key"))).cast("int")
                       .alias("months_late"))


def run_call_feedback_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    out = out_dir or new_run_dir(spark, "call_feedback_ingest")
    calls = classify_calls(t["call_feedback"], t["feedback_codes"])
    write_classified(calls, out, ["unknown_code", "late"])
    return read_classified(calls, out)


def run_card_movements_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "card_movements_ingest")
    movements = classify_movements(Tables(spark, root)["card_movements"])
    write_classified(movements, out, ["invalid"])
    return read_classified(movements, out)


def run_late_booking_report(spark: SparkSession, root: str) -> DataFrame:
    return late_bookings(Tables(spark, root)["card_movements"])


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect); the tests compare the plans with it.

CALL_FEEDBACK_INGEST_SQL = """
SELECT call_id, customer_id, day_key, month_key, feedback_code, upper(trim(campaign_kind)) AS campaign_kind,
       upper(trim(provider)) AS provider, called_at, loaded_at,
       CASE WHEN feedback_code IS NULL OR feedback_code NOT IN (SELECT code FROM feedback_codes) THEN 'unknown_code'
            WHEN day_key // 100 <> month_key THEN 'late' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (call_id) * FROM call_feedback)
"""

CARD_MOVEMENTS_INGEST_SQL = """
SELECT movement_id, customer_id, day_key, month_key, posted_at, amount, category, trim(business) AS business,
       CASE WHEN amount IS NULL OR category IS NULL THEN 'invalid'
            WHEN month_key <> day_key // 100 THEN 'late_booked' ELSE 'ok' END AS status
FROM (SELECT DISTINCT ON (movement_id) * FROM card_movements)
"""

LATE_BOOKING_REPORT_SQL = """
SELECT movement_id, customer_id, day_key, month_key,
       CAST((month_key // 100 * 12 + month_key % 100) - ((day_key // 100) // 100 * 12 + (day_key // 100) % 100)
            AS INTEGER) AS months_late
FROM (SELECT DISTINCT ON (movement_id) * FROM card_movements) WHERE month_key <> day_key // 100
"""
