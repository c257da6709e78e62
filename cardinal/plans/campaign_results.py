"""Campaign results: for each targeted inactive customer, the best call-centre outcome and the
first qualifying card purchase in a day range.

Plan shape (one job, three shuffles at most):

* calls and card movements keep only the targeted customers;
* calls with a code of the outcome catalogue are reduced to one best outcome per customer by the
  ``min`` of one number that holds code and day, so the aggregate hashes and never sorts, and a
  customer with millions of calls costs one row per task before the shuffle; the code's labels are
  attached to the few rows that remain;
* qualifying card movements are reduced the same way to the first purchase per customer;
* the base rows are left-joined to both, so repeated base rows repeat in the output.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.functions.columns import code_is, fold_code, month_of_day
from cardinal.operators.relational import first_per_key, keep_matching
from cardinal.operators.sinks import recorded_run, replace_partitions, write_table
from cardinal.plans import run_sheet
from cardinal.session import new_run_dir
from cardinal.sources.params import as_int, check_parameters
from cardinal.sources.tables import Tables

OUTCOME_COLUMNS = ["feedback_code", "call_day", "result", "reason", "subreason"]
RESULT_COLUMNS = ["customer_id", "segment", "months_inactive", "result", "reason", "subreason",
                  "call_day", "purchase_day", "amount"]

# Purchases that count: card purchases (category 1) in the retail business lines 1, 2 and 4.
PURCHASE_CATEGORY = 1
PURCHASE_BUSINESSES = ("1", "2", "4")
NO_DAY = 2**31 - 1  # stands for a missing day inside a packed number


@dataclass(frozen=True)
class CampaignResultsParams:
    month: int
    start_day: int
    end_day: int
    provider: str
    call_center: str
    exclusion: str
    kind: str


def outcome_labels(codes: DataFrame) -> DataFrame:
    """The labels of each outcome code, once for each code."""
    labels = ["result", "reason", "subreason"]
    return first_per_key(codes, ["code"], [F.asc_nulls_first(c) for c in labels]).select(
        F.col("code").alias("feedback_code"), *labels)


def known_calls(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Calls whose code is in the catalogue; null and unknown codes drop out."""
    return keep_matching(calls, F.col("feedback_code"), codes, F.col("code"))


def best_outcomes(calls: DataFrame, codes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Best outcome per key: lowest code, then earliest day, with the labels of that code.

    Output: the key columns, ``feedback_code``, ``call_day``, ``result``, ``reason``, ``subreason``.
    Repeated call rows change nothing. A call without a day comes after those of its code that have one.
    """
    packed = F.shiftleft(F.col("feedback_code").cast("long"), 32) + F.coalesce("day_key", F.lit(NO_DAY))
    best = known_calls(calls, codes).groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, F.shiftright("_best", 32).cast("int").alias("feedback_code"),
        F.nullif(F.col("_best").bitwiseAND(F.lit(2**32 - 1)).cast("int"), F.lit(NO_DAY)).alias("call_day"))
    return best.join(outcome_labels(codes), "feedback_code").select(*keys, *OUTCOME_COLUMNS)


def best_call_outcome(calls: DataFrame, codes: DataFrame, month: int, provider: str, kind: str) -> DataFrame:
    """Best call outcome per customer for one campaign month, provider and campaign kind."""
    scoped = calls.where(
        (F.col("month_key") == month) & code_is("campaign_kind", kind) & code_is("provider", provider)
    )
    return best_outcomes(scoped, codes, ["customer_id"])


def qualifying_purchases(movements: DataFrame) -> DataFrame:
    """Card purchases in the retail lines with a positive amount (null amounts never qualify)."""
    return movements.where(
        (F.col("category") == PURCHASE_CATEGORY)
        & F.rtrim("business").isin(*PURCHASE_BUSINESSES)
        & (F.col("amount") > 0)
    )


def first_purchases(purchases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Earliest purchase day per key and the lowest amount on that day (not a daily sum)."""
    # Day and cents in one number: 12 digits of cents fit 40 bits, days since 1900 the rest.
    packed = F.shiftleft((F.col("day_key") - 19000000).cast("long"), 40) + (F.col("amount") * 100).cast("long")
    cents = F.col("_first").bitwiseAND(F.lit(2**40 - 1)).cast("decimal(12,0)")
    return purchases.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, (F.shiftright("_first", 40) + 19000000).cast("int").alias("purchase_day"),
        (cents / 100).cast("decimal(12,2)").alias("amount"))


def first_purchase(movements: DataFrame, start_day: int, end_day: int) -> DataFrame:
    """First qualifying purchase per customer inside an inclusive day range."""
    in_range = qualifying_purchases(movements).where(F.col("day_key").between(start_day, end_day))
    return first_purchases(in_range, ["customer_id"])


def targeted_base(base: DataFrame, month: int | None, exclusion: str, call_center: str | None) -> DataFrame:
    """Base rows of the month (all months if ``None``) for one exclusion type and call centre."""
    cond = code_is("exclusion_type", exclusion)
    if month is not None:
        cond = cond & (F.col("month_key") == month)
    if call_center is not None:
        cond = cond & code_is("call_center", call_center)
    return base.where(cond)


def _result_columns(df: DataFrame) -> list[F.Column]:
    return [
        F.col("customer_id"), F.col("segment"), F.col("months_inactive"),
        F.col("result"), F.col("reason"), F.col("subreason"),
        F.col("call_day").cast("string").alias("call_day"),
        F.col("purchase_day").cast("string").alias("purchase_day"),
        F.col("amount").cast("decimal(9,2)").alias("amount"),
    ]


def campaign_results(tables: Mapping[str, DataFrame], p: CampaignResultsParams) -> DataFrame:
    """One row per targeted base row with its best call outcome and first purchase."""
    base = targeted_base(tables["inactive_base"], p.month, p.exclusion, p.call_center).select(
        "customer_id", "segment", "months_inactive")
    customer = F.col("customer_id")
    calls, movements = (keep_matching(tables[t], customer, base, customer) for t in ("call_feedback", "card_movements"))
    best = best_call_outcome(calls, tables["feedback_codes"], p.month, p.provider, p.kind)
    first = first_purchase(movements, p.start_day, p.end_day)
    joined = base.join(best, "customer_id", "left").join(first, "customer_id", "left")
    return joined.select(*_result_columns(joined))


def campaign_results_all_centers(tables: Mapping[str, DataFrame], p: CampaignResultsParams) -> DataFrame:
    """Campaign results for every call centre of the month in one run.

    Each base row is matched to calls of its own centre (provider equal to call_center, folded),
    so one customer can get different outcomes under different centres.
    """
    base = targeted_base(tables["inactive_base"], p.month, p.exclusion, None).where(
        F.col("call_center").isNotNull()
    ).withColumn("_center", fold_code("call_center"))
    calls = tables["call_feedback"].where(
        (F.col("month_key") == p.month) & code_is("campaign_kind", p.kind) & F.col("provider").isNotNull()
    ).withColumn("_center", fold_code("provider"))
    best = best_outcomes(calls, tables["feedback_codes"], ["_center", "customer_id"])
    first = first_purchase(tables["card_movements"], p.start_day, p.end_day)
    joined = base.join(best, ["_center", "customer_id"], "left").join(first, "customer_id", "left")
    return joined.select(F.col("call_center"), *_result_columns(joined))


def campaign_results_by_month(tables: Mapping[str, DataFrame], p: CampaignResultsParams,
                              months: Sequence[int] | None = None) -> DataFrame:
    """Campaign results for every month of the base (or ``months``) in one job.

    Month M uses calls filed under M and purchases with day_key inside calendar month M, so no
    month sees another month's calls or purchases. ``p.month``, ``p.start_day`` and
    ``p.end_day`` are ignored.
    """
    base = targeted_base(tables["inactive_base"], None, p.exclusion, p.call_center)
    calls = tables["call_feedback"].where(code_is("campaign_kind", p.kind) & code_is("provider", p.provider))
    movements = qualifying_purchases(tables["card_movements"]).withColumn("month_key", month_of_day("day_key"))
    if months is not None:
        base = base.where(F.col("month_key").isin(*months))
        calls = calls.where(F.col("month_key").isin(*months))
        movements = movements.where(F.col("month_key").isin(*months))
    best = best_outcomes(calls, tables["feedback_codes"], ["month_key", "customer_id"])
    first = first_purchases(movements, ["month_key", "customer_id"])
    joined = (base.select("month_key", "customer_id", "segment", "months_inactive")
              .join(best, ["month_key", "customer_id"], "left")
              .join(first, ["month_key", "customer_id"], "left"))
    return joined.select(F.col("month_key"), *_result_columns(joined))


__all__ = [
    "CampaignResultsParams", "best_call_outcome", "best_outcomes", "campaign_results",
    "campaign_results_all_centers", "campaign_results_by_month", "first_purchase",
    "first_purchases", "known_calls", "outcome_labels", "outcomes_by_provider_kind", "qualifying_purchases", "targeted_base",
]


def outcome_summary(calls: DataFrame, codes: DataFrame, kind: str) -> DataFrame:
    """Customers per month, call centre and best-outcome result, with their share of the customers
    the centre reached that month. Centres are compared trimmed and upper-cased."""
    scoped = calls.where(code_is("campaign_kind", kind) & F.col("provider").isNotNull()).withColumn(
        "provider", F.upper(F.trim("provider")))
    best = best_outcomes(scoped, codes, ["month_key", "provider", "customer_id"])
    per_result = best.groupBy("month_key", "provider", "result").agg(F.count(F.lit(1)).alias("customers"))
    reached = F.sum("customers").over(Window.partitionBy("month_key", "provider"))
    return per_result.select("month_key", "provider", "result", "customers",
                             (F.col("customers") / reached).alias("share"))


def outcomes_by_provider_kind(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Best outcome per month, provider, campaign kind and customer. Providers and kinds are compared in
    upper case without trailing spaces; calls without either are ignored."""
    named = calls.where(F.col("provider").isNotNull() & F.col("campaign_kind").isNotNull()).withColumns(
        {c: F.upper(F.rtrim(c)) for c in ("provider", "campaign_kind")})
    return best_outcomes(named, codes, ["month_key", "provider", "campaign_kind", "customer_id"])


# ----------------------------------------------------------------------------------------------
# Jobs: validate text parameters first, then read, compute, write and record the run.

REQUIRED_PARAMS = ("MONTH", "START_DAY", "END_DAY", "PROVIDER", "CALL_CENTER")
# Fixed values of the process: the callable base and the inactive-customer campaign kind.
DEFAULT_EXCLUSION = "07. WORKABLE BASE"
DEFAULT_KIND = "INACTIVE"


def params_from(values: Mapping[str, object]) -> CampaignResultsParams:
    """Checked, typed parameters from the run form's text values."""
    check_parameters(values, REQUIRED_PARAMS)
    return CampaignResultsParams(
        month=as_int(values["MONTH"]), start_day=as_int(values["START_DAY"]), end_day=as_int(values["END_DAY"]),
        provider=str(values["PROVIDER"]), call_center=str(values["CALL_CENTER"]),
        exclusion=str(values.get("EXCLUSION", DEFAULT_EXCLUSION)), kind=str(values.get("KIND", DEFAULT_KIND)),
    )


def run_campaign_results(spark: SparkSession, root: str, values: Mapping[str, object] | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Month-end campaign results: write the result folder, append a run record, return the rows."""
    values = dict(run_sheet.CAMPAIGN_RESULTS if values is None else values)
    p = params_from(values)
    tables = Tables(spark, root)
    out = out_dir or new_run_dir(spark, "campaign_results")
    with recorded_run(spark, "CRM/campaign_results", "Campaign results", values) as rec:
        rec.row_count = write_table(campaign_results(tables, p), f"{out}/result")
    return spark.read.parquet(f"{out}/result")


def run_best_call_outcome(spark: SparkSession, root: str) -> DataFrame:
    p = params_from(run_sheet.CAMPAIGN_RESULTS)
    t = Tables(spark, root)
    return best_call_outcome(t["call_feedback"], t["feedback_codes"], p.month, p.provider, p.kind)


def run_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    p = params_from(run_sheet.CAMPAIGN_RESULTS)
    return first_purchase(Tables(spark, root)["card_movements"], p.start_day, p.end_day)


def run_campaign_results_all_centers(spark: SparkSession, root: str) -> DataFrame:
    values = {**run_sheet.CAMPAIGN_RESULTS}
    return campaign_results_all_centers(Tables(spark, root), params_from(values))


def run_campaign_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outcome_summary(t["call_feedback"], t["feedback_codes"], DEFAULT_KIND)


def run_campaign_results_by_provider_kind(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return outcomes_by_provider_kind(t["call_feedback"], t["feedback_codes"])


def run_campaign_results_backfill(spark: SparkSession, root: str, months: Sequence[int] | None = None,
                                  out_dir: str | None = None) -> DataFrame:
    """Campaign results of every base month (or ``months``), each month written as its own partition.

    A rerun replaces the months it covers, also those that have no rows any more.
    """
    p = params_from(run_sheet.CAMPAIGN_RESULTS)
    out = out_dir or new_run_dir(spark, "campaign_results_backfill")
    results = campaign_results_by_month(Tables(spark, root), p, months)
    covered = ["month_key="] if months is None else [f"month_key={m}" for m in months]
    replace_partitions(results, f"{out}/result", ["month_key"], covered)
    return spark.read.schema(results.schema).parquet(f"{out}/result").select("month_key", *RESULT_COLUMNS)


# ----------------------------------------------------------------------------------------------
# The same results in plain SQL (DuckDB dialect), for the scheduled March 2025 run; the tests compare the plans with it.

BEST_CALL_OUTCOME_SQL = """
WITH calls AS (
  SELECT c.customer_id, c.feedback_code, c.day_key, f.result, f.reason, f.subreason
  FROM call_feedback c JOIN feedback_codes f ON c.feedback_code = f.code
  WHERE c.month_key = 202503 AND lower(rtrim(c.campaign_kind)) = 'inactive'
    AND lower(rtrim(c.provider)) = 'voxandina'
)
SELECT customer_id, feedback_code, day_key AS call_day, result, reason, subreason FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feedback_code, day_key,
    result NULLS FIRST, reason NULLS FIRST, subreason NULLS FIRST) AS rn FROM calls) WHERE rn = 1
"""

FIRST_PURCHASE_SQL = """
SELECT customer_id, day_key AS purchase_day, amount FROM (
  SELECT customer_id, day_key, amount,
         row_number() OVER (PARTITION BY customer_id ORDER BY day_key, amount) AS rn
  FROM card_movements
  WHERE day_key BETWEEN 20250310 AND 20250325 AND category = 1
    AND rtrim(business) IN ('1', '2', '4') AND amount > 0) WHERE rn = 1
"""

CAMPAIGN_RESULTS_SQL = f"""
WITH best AS ({BEST_CALL_OUTCOME_SQL}), firstbuy AS ({FIRST_PURCHASE_SQL})
SELECT b.customer_id, b.segment, b.months_inactive, c.result, c.reason, c.subreason,
       CAST(c.call_day AS VARCHAR) AS call_day, CAST(f.purchase_day AS VARCHAR) AS purchase_day,
       CAST(f.amount AS DECIMAL(9,2)) AS amount
FROM inactive_base b
LEFT JOIN best c ON b.customer_id = c.customer_id
LEFT JOIN firstbuy f ON b.customer_id = f.customer_id
WHERE b.month_key = 202503 AND lower(rtrim(b.call_center)) = 'voxandina'
  AND lower(rtrim(b.exclusion_type)) = '07. workable base'
"""

CAMPAIGN_RESULTS_ALL_CENTERS_SQL = """
WITH calls AS (
  SELECT lower(rtrim(c.provider)) AS center, c.customer_id, c.feedback_code, c.day_key,
         f.result, f.reason, f.subreason
  FROM call_feedback c JOIN feedback_codes f ON c.feedback_code = f.code
  WHERE c.month_key = 202503 AND lower(rtrim(c.campaign_kind)) = 'inactive' AND c.provider IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY center, customer_id ORDER BY feedback_code,
    day_key, result NULLS FIRST, reason NULLS FIRST, subreason NULLS FIRST) AS rn FROM calls) WHERE rn = 1
), firstbuy AS (
  SELECT * FROM (SELECT customer_id, day_key, amount,
    row_number() OVER (PARTITION BY customer_id ORDER BY day_key, amount) AS rn FROM card_movements
    WHERE day_key BETWEEN 20250310 AND 20250325 AND category = 1
      AND rtrim(business) IN ('1', '2', '4') AND amount > 0) WHERE rn = 1
)
SELECT b.call_center, b.customer_id, b.segment, b.months_inactive, c.result, c.reason, c.subreason,
       CAST(c.day_key AS VARCHAR) AS call_day, CAST(f.day_key AS VARCHAR) AS purchase_day,
       CAST(f.amount AS DECIMAL(9,2)) AS amount
FROM inactive_base b
LEFT JOIN best c ON lower(rtrim(b.call_center)) = c.center AND b.customer_id = c.customer_id
LEFT JOIN firstbuy f ON b.customer_id = f.customer_id
WHERE b.month_key = 202503 AND b.call_center IS NOT NULL
  AND lower(rtrim(b.exclusion_type)) = '07. workable base'
"""

CAMPAIGN_RESULTS_BY_MONTH_SQL = """
WITH calls AS (
  SELECT c.month_key, c.customer_id, c.feedback_code, c.day_key, f.result, f.reason, f.subreason
  FROM call_feedback c JOIN feedback_codes f ON c.feedback_code = f.code
  WHERE lower(rtrim(c.campaign_kind)) = 'inactive' AND lower(rtrim(c.provider)) = 'voxandina'
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month_key, customer_id ORDER BY feedback_code,
    day_key, result NULLS FIRST, reason NULLS FIRST, subreason NULLS FIRST) AS rn FROM calls) WHERE rn = 1
), firstbuy AS (
  SELECT * FROM (SELECT customer_id, day_key // 100 AS month_key, day_key, amount,
    row_number() OVER (PARTITION BY customer_id, day_key // 100 ORDER BY day_key, amount) AS rn
    FROM card_movements
    WHERE category = 1 AND rtrim(business) IN ('1', '2', '4') AND amount > 0) WHERE rn = 1
)
SELECT b.month_key, b.customer_id, b.segment, b.months_inactive, c.result, c.reason, c.subreason,
       CAST(c.day_key AS VARCHAR) AS call_day, CAST(f.day_key AS VARCHAR) AS purchase_day,
       CAST(f.amount AS DECIMAL(9,2)) AS amount
FROM inactive_base b
LEFT JOIN best c ON b.month_key = c.month_key AND b.customer_id = c.customer_id
LEFT JOIN firstbuy f ON b.month_key = f.month_key AND b.customer_id = f.customer_id
WHERE lower(rtrim(b.call_center)) = 'voxandina' AND lower(rtrim(b.exclusion_type)) = '07. workable base'
"""

CAMPAIGN_RESULTS_BY_PROVIDER_KIND_SQL = """
SELECT month_key, provider, campaign_kind, customer_id, feedback_code, call_day, result, reason, subreason FROM (
  SELECT c.month_key, upper(rtrim(c.provider)) AS provider, upper(rtrim(c.campaign_kind)) AS campaign_kind,
         c.customer_id, c.feedback_code, c.day_key AS call_day, f.result, f.reason, f.subreason,
         row_number() OVER (PARTITION BY c.month_key, upper(rtrim(c.provider)), upper(rtrim(c.campaign_kind)),
                            c.customer_id ORDER BY c.feedback_code, c.day_key) AS rn
  FROM call_feedback c JOIN feedback_codes f ON c.feedback_code = f.code
  WHERE c.provider IS NOT NULL AND c.campaign_kind IS NOT NULL) WHERE rn = 1
"""

CAMPAIGN_OUTCOME_SUMMARY_SQL = """
WITH calls AS (
  SELECT c.month_key, upper(trim(c.provider)) AS provider, c.customer_id, c.feedback_code, c.day_key,
         f.result, f.reason, f.subreason
  FROM call_feedback c JOIN feedback_codes f ON c.feedback_code = f.code
  WHERE lower(rtrim(c.campaign_kind)) = 'inactive' AND c.provider IS NOT NULL
), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY month_key, provider, customer_id ORDER BY feedback_code,
    day_key, result NULLS FIRST, reason NULLS FIRST, subreason NULLS FIRST) AS rn FROM calls) WHERE rn = 1
), per AS (SELECT month_key, provider, result, count(*) AS customers FROM best GROUP BY ALL)
SELECT month_key, provider, result, customers,
       customers / sum(customers) OVER (PARTITION BY month_key, provider) AS share
FROM per
"""
