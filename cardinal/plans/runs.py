"""Run-log jobs: typed ingest, parameter flattening, history view, tallies and last-used state.

The run log is an append-only table of run records (one row per run). These jobs read it as data:
nothing is kept in a local state file, so every executor and every user sees the same history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.functions.columns import as_bound_value, overlay_params, text_map
from cardinal.operators.relational import first_per_key, top_rows
from cardinal.operators.sinks import SECRET_KEYS, append_table
from cardinal.session import new_run_dir, path_exists
from cardinal.sources.tables import SCHEMAS, Tables

TEXT_MAP = T.MapType(T.StringType(), T.StringType())
RUN_HISTORY_SCHEMA = T.StructType([
    T.StructField("process_id", T.StringType()), T.StructField("process_name", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()), T.StructField("finished_at", T.TimestampNTZType()),
    T.StructField("duration_seconds", T.DoubleType()), T.StructField("row_count", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("parameters", TEXT_MAP), T.StructField("export_options", TEXT_MAP),
])


def without_secrets(m: F.Column) -> F.Column:
    """Drop map entries whose key names a password or similar secret, also inside values that are JSON text."""
    names = "|".join(SECRET_KEYS)
    entry = rf'(?i)"[^"]*(?:{names})[^"]*"\s*:\s*(?:"(?:\\.|[^"\\])*"|[^,\[\]{{}}"]+)'

    def nested(value: F.Column) -> F.Column:
        left = F.regexp_replace(F.regexp_replace(value, rf"{entry}\s*,\s*", ""), rf",?\s*{entry}", "")
        return F.when(F.ltrim(value).rlike(r"^[\[{]"), left).otherwise(value)

    kept = F.map_filter(m, lambda k, v: ~F.lower(k).rlike(names))
    return F.transform_values(kept, lambda k, v: nested(v))


def read_run_log_json(spark: SparkSession, path: str) -> DataFrame:
    """Run records stored as JSON lines (one object per run) in the files of a folder; no file gives no rows.

    Old records lack ``export_options``; parameters and options are kept as JSON text. A line that is no
    record, such as one that a stopped job left half-written, has status ``unreadable`` and its text as message.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS["run_log"])
    stored = {"parameters_json": "parameters_used", "export_options_json": "export_options"}
    schema = T.StructType([T.StructField(stored.get(f.name, f.name), f.dataType) for f in SCHEMAS["run_log"]])
    raw = spark.read.schema(schema.add("damaged", "string")).option("columnNameOfCorruptRecord", "damaged") \
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").json(path)
    damaged = F.col("damaged").isNotNull()
    return raw.withColumns({"status": F.when(damaged, "unreadable").otherwise(F.col("status")),
                            "error_message": F.coalesce("damaged", "error_message")}).drop("damaged") \
        .withColumnsRenamed({kept: name for name, kept in stored.items()})


def run_history_files(spark: SparkSession, path: str) -> DataFrame:
    """The run history of a folder of run records, each as stored: repeated ones are kept, durations not computed anew."""
    return read_run_log_json(spark, path).select(
        *(F.col(f.name) for f in RUN_HISTORY_SCHEMA[:8]), without_secrets(text_map("parameters_json")).alias("parameters"),
        without_secrets(text_map("export_options_json")).alias("export_options"))


def run_history(log: DataFrame) -> DataFrame:
    """Typed run history: maps parsed from JSON, duration from the timestamps, secrets dropped."""
    return log.select(
        "process_id", "process_name", "started_at", "finished_at",
        (F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1e6))
        .cast("double").alias("duration_seconds"),
        "row_count", "status", "error_message",
        without_secrets(text_map("parameters_json")).alias("parameters"),
        without_secrets(text_map("export_options_json")).alias("export_options"),
    )


def run_parameters(log: DataFrame) -> DataFrame:
    """One row per run and parameter, with the value as it would be bound."""
    exploded = log.select("process_id", "started_at", F.explode(text_map("parameters_json")).alias("name", "value"))
    return exploded.select("process_id", "started_at", "name", "value", as_bound_value("value").alias("bound_value"))


def recent_runs(log: DataFrame, n: int = 200) -> DataFrame:
    """The newest ``n`` runs for the history view; each task keeps only its own newest ``n``."""
    order = [F.col("finished_at").desc_nulls_last(), F.col("started_at").desc_nulls_last(),
             F.col("process_id").asc_nulls_first()]
    top = top_rows(log, order, n)
    return top.select(
        "position", "process_name", F.date_format("started_at", "yyyy-MM-dd HH:mm:ss").alias("started"),
        F.round(F.col("duration_seconds"), 1).alias("duration"), "row_count", "status", "error_message",
    )


def run_tally(log: DataFrame, by: Sequence[str] = ("process_id",)) -> DataFrame:
    """Successful runs out of all runs (status ``success``, case and surrounding spaces ignored)."""
    ok = F.lower(F.trim(F.col("status"))) == "success"
    return log.groupBy(*by).agg(F.count_if(ok).alias("successes"), F.count(F.lit(1)).alias("runs"))


def latest_state(log: DataFrame) -> DataFrame:
    """Last used parameters per process: its most recent run, failed and cancelled runs included."""
    last = first_per_key(log, ["process_id"], [F.col("finished_at").desc_nulls_last(),
                                               F.col("started_at").desc_nulls_last(),
                                               F.col("parameters_json").asc_nulls_last()])
    return last.select("process_id", "finished_at", text_map("parameters_json").alias("parameters"))


def workflow_step_params(spark: SparkSession, log: DataFrame,
                         steps: Sequence[tuple[int, str, Mapping[str, str]]]) -> DataFrame:
    """Parameters each workflow step would run with: last used values overlaid by the step's own."""
    step_rows = [(step, pid, dict(over)) for step, pid, over in steps]
    step_df = spark.createDataFrame(step_rows, T.StructType([
        T.StructField("step", T.IntegerType()), T.StructField("process_id", T.StringType()),
        T.StructField("overrides", TEXT_MAP)]))
    state = latest_state(log).select("process_id", "parameters")
    joined = step_df.join(state, "process_id", "left")
    return joined.select("step", "process_id", overlay_params("parameters", "overrides").alias("parameters"))


# Month-end workflow steps and their own overrides.
MONTHLY_CLOSE_STEPS = (
    (1, "GOV/distribution_extracts", {}),
    (2, "CRM/campaign_results", {"PROVIDER": "VOXANDINA"}),
    (3, "MODELS/risk", {}),
)


def run_run_history_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest raw run records into a typed run-log table (appended by column name)."""
    out = out_dir or new_run_dir(spark, "run_history")
    typed = run_history(Tables(spark, root)["run_log"])
    append_table(typed, f"{out}/run_history", RUN_HISTORY_SCHEMA)
    return spark.read.schema(RUN_HISTORY_SCHEMA).parquet(f"{out}/run_history")


def run_run_parameters(spark: SparkSession, root: str) -> DataFrame:
    return run_parameters(Tables(spark, root)["run_log"])


def run_recent_runs(spark: SparkSession, root: str) -> DataFrame:
    return recent_runs(Tables(spark, root)["run_log"])


def run_run_tally(spark: SparkSession, root: str) -> DataFrame:
    return run_tally(Tables(spark, root)["run_log"])


def run_latest_state(spark: SparkSession, root: str) -> DataFrame:
    return latest_state(Tables(spark, root)["run_log"])


def run_workflow_step_params(spark: SparkSession, root: str) -> DataFrame:
    return workflow_step_params(spark, Tables(spark, root)["run_log"], MONTHLY_CLOSE_STEPS)


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect); the tests compare the plans with it.

RUN_HISTORY_SQL = """
SELECT process_id, process_name, started_at, finished_at,
       epoch_us(finished_at) / 1e6 - epoch_us(started_at) / 1e6 AS duration_seconds,
       row_count, status, error_message,
       json_transform(parameters_json, '"MAP(VARCHAR, VARCHAR)"') AS parameters,
       json_transform(export_options_json, '"MAP(VARCHAR, VARCHAR)"') AS export_options
FROM run_log
"""

# As stored, with the duration that the job measured.
STORED_RUN_HISTORY_SQL = """
SELECT * EXCLUDE (parameters_json, export_options_json), json_transform(parameters_json, '"MAP(VARCHAR, VARCHAR)"') AS parameters,
       json_transform(export_options_json, '"MAP(VARCHAR, VARCHAR)"') AS export_options
FROM run_log
"""

RUN_PARAMETERS_SQL = """
SELECT process_id, started_at, e.key AS name, e.value AS value,
       CASE WHEN regexp_matches(e.value, '^\\d{4}-\\d{2}-\\d{2}$') THEN replace(e.value, '-', '') ELSE e.value END
         AS bound_value
FROM (SELECT process_id, started_at,
             unnest(map_entries(json_transform(parameters_json, '"MAP(VARCHAR, VARCHAR)"'))) AS e FROM run_log)
"""

RECENT_RUNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, process_name, strftime(started_at, '%Y-%m-%d %H:%M:%S') AS started,
       round(duration_seconds, 1) AS duration, row_count, status, error_message FROM (
  SELECT *, row_number() OVER (ORDER BY finished_at DESC NULLS LAST, started_at DESC NULLS LAST,
                                        process_id ASC NULLS FIRST) AS position FROM run_log)
WHERE position <= 200
"""

RUN_TALLY_SQL = """
SELECT process_id, count(*) FILTER (WHERE lower(trim(status)) = 'success') AS successes, count(*) AS runs
FROM run_log GROUP BY process_id
"""

LATEST_STATE_SQL = """
SELECT process_id, finished_at, json_transform(parameters_json, '"MAP(VARCHAR, VARCHAR)"') AS parameters FROM (
  SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY finished_at DESC NULLS LAST,
    started_at DESC NULLS LAST, parameters_json ASC NULLS LAST) AS rn FROM run_log) WHERE rn = 1
"""

WORKFLOW_STEP_PARAMS_SQL = f"""
WITH s AS (SELECT * FROM (VALUES (1, 'GOV/distribution_extracts'), (2, 'CRM/campaign_results'), (3, 'MODELS/risk'))
           AS t(step, process_id)),
l AS ({LATEST_STATE_SQL})
SELECT CAST(s.step AS INTEGER) AS step, s.process_id,
  CASE WHEN s.step = 2
       THEN map_concat(coalesce(l.parameters, MAP {{}}::MAP(VARCHAR, VARCHAR)), MAP {{'PROVIDER': 'VOXANDINA'}})
       ELSE coalesce(l.parameters, MAP {{}}::MAP(VARCHAR, VARCHAR)) END AS parameters
FROM s LEFT JOIN l ON s.process_id = l.process_id
"""
