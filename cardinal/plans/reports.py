"""Month-end reports and the month-end workflow.

* ``risk_snapshot``        one month of precomputed risk scores (bound SQL, no score computed)
* ``risk_latest``          one current score per customer and month (latest rescoring wins)
* ``inactive_customers``   last movement of a month more than N days before the run date
* ``distribution_extracts``labelled full snapshots of several tables with a manifest
* ``monthly_close``        extracts, campaign results and risk snapshot in order, with overrides
* ``run_report``           run any process by id with checked, bound text parameters
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.functions.columns import days_between
from cardinal.operators.relational import first_per_key
from cardinal.operators.sinks import recorded_run, write_table
from cardinal.plans import campaign_results as CR
from cardinal.plans import run_sheet
from cardinal.session import new_run_dir
from cardinal.sources.params import as_int, as_timestamp, check_parameters, param_query
from cardinal.sources.tables import Tables

# Spark SQL of the risk snapshot process; ``:MONTH`` is bound as data, never pasted into the text.
RISK_SNAPSHOT_QUERY = "SELECT customer_id, month_key, risk_score FROM {risk_scores} WHERE month_key = :MONTH"


def risk_snapshot(spark: SparkSession, scores: DataFrame, month: object) -> DataFrame:
    """Customer, month and score of every row of one month; rescored customers appear twice."""
    return param_query(spark, RISK_SNAPSHOT_QUERY, {"MONTH": as_int(month)}, ["MONTH"], risk_scores=scores)


def risk_latest(scores: DataFrame) -> DataFrame:
    """One score per customer and month: the latest ``scored_at``, then the greatest model version.

    Rows equal in both are broken by the higher score, so reruns pick the same row.
    """
    latest = first_per_key(scores, ["customer_id", "month_key"],
                           [F.col("scored_at").desc_nulls_last(), F.col("model_version").desc_nulls_last(),
                            F.col("risk_score").desc_nulls_last()])
    return latest.select("customer_id", "month_key", "risk_score", "model_version")


def inactive_customers(movements: DataFrame, month: int, days: int, as_of: dt.datetime) -> DataFrame:
    """Customers whose last movement booked in ``month`` is more than ``days`` calendar days
    before ``as_of`` (midnights crossed). Customers without movements that month do not appear."""
    last = movements.where(F.col("month_key") == month).groupBy("customer_id").agg(
        F.max("posted_at").alias("last_transaction"))
    return last.where(days_between("last_transaction", F.lit(as_of).cast("timestamp_ntz")) > days)


def inactive_customers_by_month(movements: DataFrame, days: int, run_day: int) -> DataFrame:
    """``inactive_customers`` of every booked month, each against day ``run_day`` of the month after it."""
    last = movements.groupBy("month_key", "customer_id").agg(F.max("posted_at").alias("last_transaction"))
    first_day = F.to_date((F.col("month_key") * 100 + 1).cast("string"), "yyyyMMdd")
    run_date = F.date_add(F.add_months(first_day, 1), run_day - 1)
    return last.where(days_between("last_transaction", run_date) > days)


def distribution_extracts(tables: Mapping[str, DataFrame], mapping: Mapping[str, str], out_dir: str,
                          partition: Mapping[str, object] | None = None) -> list[tuple[str, str, int]]:
    """Write a full, unchanged snapshot of each mapped table under ``out_dir/<label>``.

    Returns ``(label, source_table, rows written)``; sources are only read.
    """
    suffix = "".join(f"/{k}={v}" for k, v in (partition or {}).items())
    out = []
    for label, table in mapping.items():
        n = write_table(tables[table], f"{out_dir}/{label}{suffix}")
        out.append((label, table, n))
    return out


def extracts_manifest(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), "label string, source_table string, row_count bigint")


# ----------------------------------------------------------------------------------------------
# Processes and the entry point

@dataclass(frozen=True)
class Process:
    process_id: str
    name: str
    required: tuple[str, ...]
    results: Callable[[SparkSession, Tables, Mapping[str, object]], dict[str, DataFrame]]


def _campaign_results(spark, tables, params):
    return {"CAMPAIGN_RESULTS": CR.campaign_results(tables, CR.params_from(params))}


def _risk(spark, tables, params):
    return {"RISK_SNAPSHOT": risk_snapshot(spark, tables["risk_scores"], params["MONTH"])}


def _inactive(spark, tables, params):
    return {"INACTIVE_CUSTOMERS": inactive_customers(tables["card_movements"], as_int(params["MONTH"]),
                                                     as_int(params["DAYS"]), as_timestamp(params["as_of"]))}


def _extract_sources(spark, tables, params):
    mapping = params.get("MAPPING") or run_sheet.DISTRIBUTION_MAPPING
    return {label: tables[table] for label, table in mapping.items()}


def _store_recommendation(spark, tables, params):
    from cardinal.plans import audience as A

    segs = A.audience_segments(tables["store_preference"], tables["credit_cards"], as_int(params["WEEK"]),
                               as_int(params["MONTH"]))
    return {"AUDIENCE": A.audience_consent(segs, tables["contact_consent"])}


PROCESSES: dict[str, Process] = {
    "GOV/distribution_extracts": Process("GOV/distribution_extracts", "Distribution extracts", (), _extract_sources),
    "CRM/campaign_results": Process("CRM/campaign_results", "Campaign results", CR.REQUIRED_PARAMS,
                                    _campaign_results),
    "MODELS/risk": Process("MODELS/risk", "Risk snapshot", ("MONTH",), _risk),
    "CRM/inactive_customers": Process("CRM/inactive_customers", "Inactive customers", ("MONTH", "DAYS", "as_of"),
                                      _inactive),
    "CRM/store_recommendation": Process("CRM/store_recommendation", "Store recommendation audience",
                                        ("WEEK", "MONTH"), _store_recommendation),
}


def run_report(spark: SparkSession, tables: Tables, process_id: str,
               params: Mapping[str, object] | None) -> DataFrame:
    """Rows of a process, by id. Missing parameters fail before any table is read."""
    if process_id not in PROCESSES:
        raise KeyError(f"unknown process {process_id!r}")
    proc = PROCESSES[process_id]
    check_parameters(params, proc.required)
    results = proc.results(spark, tables, dict(params or {}))
    if len(results) == 1:
        return next(iter(results.values()))
    from cardinal.operators.relational import union_tagged
    return union_tagged(results)


# ----------------------------------------------------------------------------------------------
# Month-end workflow

MONTHLY_CLOSE_STEPS = ("GOV/distribution_extracts", "CRM/campaign_results", "MODELS/risk")


def month_window(month: int) -> tuple[int, int]:
    """First and last day keys of a month key."""
    y, m = divmod(month, 100)
    return month * 100 + 1, month * 100 + calendar.monthrange(y, m)[1]


def close_params(month: int, cr_values: Mapping[str, object] | None = None) -> list[dict[str, object]]:
    """Parameters of the three steps for one month (calendar-month purchase window by default)."""
    first, last = month_window(month)
    cr = {"MONTH": str(month), "START_DAY": str(first), "END_DAY": str(last),
          "PROVIDER": "VOXANDINA", "CALL_CENTER": "VOXANDINA"}
    cr.update(cr_values or {})
    return [{}, cr, {"MONTH": str(month)}]


def monthly_close(spark: SparkSession, tables: Tables, step_params: Sequence[Mapping[str, object]],
                  overrides: Mapping[int, Mapping[str, object]], out_dir: str,
                  partition: Mapping[str, object] | None = None,
                  continue_on_error: bool = False) -> list[tuple[int | None, str, int]]:
    """Run the three steps in order; each step's params are overlaid by its overrides.

    Every result is written under ``out_dir/<label>`` (in ``partition`` if given); one run
    record is appended per step. A failing step stops the rest unless ``continue_on_error``.
    Returns ``(step, label, rows)`` plus a ``TOTAL`` row.
    """
    suffix = "".join(f"/{k}={v}" for k, v in (partition or {}).items())
    counts: list[tuple[int | None, str, int]] = []
    for step, (pid, base) in enumerate(zip(MONTHLY_CLOSE_STEPS, step_params), start=1):
        params = {**base, **(overrides.get(step) or {})}
        proc = PROCESSES[pid]
        try:
            with recorded_run(spark, pid, proc.name, params) as rec:
                check_parameters(params, proc.required)
                for label, df in proc.results(spark, tables, params).items():
                    path = f"{out_dir}/{label}{suffix}"
                    n = write_table(df, path)
                    counts.append((step, label, n))
                    rec.row_count += n
        except Exception:
            if not continue_on_error:
                raise
    counts.append((None, "TOTAL", sum(n for _, _, n in counts)))
    return counts


def run_risk_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return risk_snapshot(spark, Tables(spark, root)["risk_scores"], run_sheet.RISK_SNAPSHOT["MONTH"])


def run_risk_latest(spark: SparkSession, root: str) -> DataFrame:
    return risk_latest(Tables(spark, root)["risk_scores"])


def run_inactive_customers(spark: SparkSession, root: str) -> DataFrame:
    v = run_sheet.INACTIVE_CUSTOMERS
    return inactive_customers(Tables(spark, root)["card_movements"], as_int(v["MONTH"]), as_int(v["DAYS"]),
                              as_timestamp(v["as_of"]))


def run_inactive_customers_backfill(spark: SparkSession, root: str) -> DataFrame:
    return inactive_customers_by_month(Tables(spark, root)["card_movements"],
                                       as_int(run_sheet.INACTIVE_CUSTOMERS["DAYS"]), run_sheet.INACTIVE_RUN_DAY)


def run_report_entry(spark: SparkSession, root: str) -> DataFrame:
    return run_report(spark, Tables(spark, root), "MODELS/risk", run_sheet.RISK_SNAPSHOT)


def run_distribution_extracts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "distribution_extracts")
    rows = distribution_extracts(Tables(spark, root), run_sheet.DISTRIBUTION_MAPPING, out)
    return extracts_manifest(spark, rows)


def run_monthly_close(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "monthly_close")
    params = [{"MAPPING": run_sheet.DISTRIBUTION_MAPPING}, dict(run_sheet.CAMPAIGN_RESULTS),
              dict(run_sheet.RISK_SNAPSHOT)]
    counts = monthly_close(spark, Tables(spark, root), params, run_sheet.MONTHLY_CLOSE_OVERRIDES, out)
    return spark.createDataFrame(counts, "step int, label string, row_count bigint")


def run_monthly_close_backfill(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The month-end workflow for each month in order, each month written to its own partition."""
    out = out_dir or new_run_dir(spark, "monthly_close_backfill")
    tables = Tables(spark, root)
    rows = []
    for month in run_sheet.BACKFILL_MONTHS:
        params = close_params(month)
        params[0] = {"MAPPING": run_sheet.DISTRIBUTION_MAPPING}
        counts = monthly_close(spark, tables, params, {}, out, partition={"month_key": month})
        rows.extend((month, label, n) for _, label, n in counts)
    return spark.createDataFrame(rows, "month_key int, label string, row_count bigint")


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect); the tests compare the plans with it.

RISK_SNAPSHOT_SQL = "SELECT customer_id, month_key, risk_score FROM risk_scores WHERE month_key = 202503"

RISK_LATEST_SQL = """
SELECT customer_id, month_key, risk_score, model_version FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, month_key
    ORDER BY scored_at DESC NULLS LAST, model_version DESC NULLS LAST, risk_score DESC NULLS LAST) AS rn FROM risk_scores) WHERE rn = 1
"""

INACTIVE_CUSTOMERS_SQL = """
SELECT customer_id, max(posted_at) AS last_transaction FROM card_movements WHERE month_key = 202503
GROUP BY customer_id
HAVING date_diff('day', CAST(max(posted_at) AS DATE), DATE '2025-04-15') > 30
"""

DISTRIBUTION_EXTRACTS_SQL = """
SELECT 'CARDS' AS label, 'credit_cards' AS source_table, count(*) AS row_count FROM credit_cards
UNION ALL SELECT 'SCORES', 'risk_scores', count(*) FROM risk_scores
UNION ALL SELECT 'CONSENT', 'contact_consent', count(*) FROM contact_consent
"""

MONTHLY_CLOSE_SQL = f"""
WITH r AS (
  SELECT 1 AS step, 'CARDS' AS label, count(*) AS row_count FROM credit_cards
  UNION ALL SELECT 1, 'SCORES', count(*) FROM risk_scores
  UNION ALL SELECT 1, 'CONSENT', count(*) FROM contact_consent
  UNION ALL SELECT 2, 'CAMPAIGN_RESULTS', count(*) FROM ({CR.CAMPAIGN_RESULTS_SQL})
  UNION ALL SELECT 3, 'RISK_SNAPSHOT', count(*) FROM risk_scores WHERE month_key = 202503)
SELECT CAST(step AS INTEGER) AS step, label, row_count FROM r
UNION ALL SELECT NULL, 'TOTAL', sum(row_count) FROM r
"""

MONTHLY_CLOSE_BACKFILL_SQL = f"""
WITH months AS (SELECT * FROM (VALUES (202501), (202502), (202503), (202504), (202505), (202506)) AS t(month_key)),
cr AS (SELECT month_key, count(*) AS n FROM ({CR.CAMPAIGN_RESULTS_BY_MONTH_SQL}) GROUP BY month_key),
rs AS (SELECT month_key, count(*) AS n FROM risk_scores GROUP BY month_key),
r AS (SELECT m.month_key, 'CARDS' AS label, (SELECT count(*) FROM credit_cards) AS row_count FROM months m
UNION ALL SELECT m.month_key, 'SCORES', (SELECT count(*) FROM risk_scores) FROM months m
UNION ALL SELECT m.month_key, 'CONSENT', (SELECT count(*) FROM contact_consent) FROM months m
UNION ALL SELECT m.month_key, 'CAMPAIGN_RESULTS', coalesce(cr.n, 0) FROM months m LEFT JOIN cr USING (month_key)
UNION ALL SELECT m.month_key, 'RISK_SNAPSHOT', coalesce(rs.n, 0) FROM months m LEFT JOIN rs USING (month_key))
SELECT * FROM r UNION ALL SELECT month_key, 'TOTAL', sum(row_count) FROM r GROUP BY month_key
"""

INACTIVE_CUSTOMERS_BACKFILL_SQL = """
SELECT month_key, customer_id, max(posted_at) AS last_transaction FROM card_movements GROUP BY month_key, customer_id
HAVING date_diff('day', CAST(max(posted_at) AS DATE),
                 CAST(make_date(month_key // 100, month_key % 100, 15) + INTERVAL 1 MONTH AS DATE)) > 30
"""
