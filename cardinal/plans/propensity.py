"""The chance that each callable customer buys during the coming campaign, so that the likeliest are called first.

A logistic regression learns from the campaigns of earlier months: who was callable then, what they had
bought until that campaign began, and whether they bought while it ran. Each campaign sees only
purchases from before its first day, so nothing of the scored campaign's own days is used.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardinal.plans import run_sheet
from cardinal.plans.campaign_results import qualifying_purchases, targeted_base
from cardinal.session import materialize
from cardinal.sources.params import as_int
from cardinal.sources.tables import Tables

RECENT_DAYS = 30
PRIOR_DAYS = 10  # of average activity that every customer is credited with, so that few purchases say little
FEATURES = ("usual_rate", "recent_rate")


def months_before(day: int, months: int) -> int:
    """The same day of the month, as a day key, some months earlier (perhaps a day that the month lacks)."""
    month = day // 10000 * 12 + day // 100 % 100 - 1 - months
    return month // 12 * 10000 + (month % 12 + 1) * 100 + day % 100


def _date(day: int) -> dt.date:
    """The date of a day key; days that the month lacks count on into the next one."""
    return dt.date(day // 10000, day // 100 % 100, 1) + dt.timedelta(day % 100 - 1)


def activity_before(movements: DataFrame, customers: DataFrame, starts: Mapping[int, int], length: int) -> DataFrame:
    """``customer_id, month_key, usual_rate, recent_rate, bought`` for each campaign month in ``starts``.

    ``starts`` maps months to the campaign's first day, ``length`` is how far its last day key lies beyond.
    The rates are logarithms of purchases a day before that day, over all earlier days and over the last 30,
    relative to the average customer. ``bought`` tells whether a purchase fell into the campaign, as far as
    movements go before the latest campaign. Repeated movements count once.
    """
    purchases = qualifying_purchases(movements).where(F.col("day_key") < max(starts.values())) \
        .join(customers, "customer_id", "left_semi").select("customer_id", "movement_id", "day_key").distinct()
    columns = []
    for month, start in starts.items():
        recent = int((_date(start) - dt.timedelta(RECENT_DAYS)).strftime("%Y%m%d"))
        day = F.col("day_key")
        columns += [F.count_if(day < start).alias(f"before_{month}"),
                    F.count_if((day >= recent) & (day < start)).alias(f"recent_{month}"),
                    F.count_if(day.between(start, start + length)).alias(f"during_{month}")]
    counted = materialize(purchases.groupBy("customer_id").agg(F.min("day_key").alias("first_day"), *columns), "propensity")
    names = [c for c in counted.columns if c.startswith(("before_", "recent_"))]
    totals = counted.agg(F.min("first_day").alias("first_day"), *(F.sum(c).alias(c) for c in names)).first()
    people = max(customers.count(), 1)

    def rate(name: str, days: int) -> F.Column:
        usual = max((totals[name] or 0) / people / days, 1e-6)
        return F.log((F.coalesce(F.col(name), F.lit(0)) + PRIOR_DAYS * usual) / ((days + PRIOR_DAYS) * usual))

    def months():
        for month, start in starts.items():
            days = max((_date(start) - _date(totals.first_day or start)).days, 1)
            yield F.struct(F.lit(month).alias("month_key"), rate(f"before_{month}", days).alias("usual_rate"),
                           rate(f"recent_{month}", min(days, RECENT_DAYS)).alias("recent_rate"),
                           (F.coalesce(F.col(f"during_{month}"), F.lit(0)) > 0).cast("double").alias("bought"))

    return customers.join(counted, "customer_id", "left").select("customer_id", F.inline(F.array(*months())))


def purchase_propensity(tables: Mapping[str, DataFrame], month: int, start_day: int, end_day: int, exclusion: str,
                        earlier: int = 3) -> DataFrame:
    """``customer_id, score`` for every customer of the month's base: the chance of a purchase in the campaign.

    Learned from the same days of the ``earlier`` months before. Customers without purchases are scored as
    such. Base rows without a customer are left out. Fails if no earlier month has a base to learn from.
    """
    starts = {months_before(month * 100 + 1, k) // 100: months_before(start_day, k) for k in range(earlier + 1)}
    base = targeted_base(tables["inactive_base"], None, exclusion, None) \
        .where(F.col("month_key").isin(*starts) & F.col("customer_id").isNotNull()) \
        .select("customer_id", "month_key").distinct()
    base = materialize(base, "propensity")
    activity = activity_before(tables["card_movements"], base.select("customer_id").distinct(), starts, end_day - start_day)
    rows = materialize(base.join(activity, ["customer_id", "month_key"]), "propensity")
    known = rows.where(F.col("month_key") != month)
    if known.isEmpty():
        raise ValueError(f"no callable customers in the {earlier} months before {month} to learn from")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(labelCol="bought", regParam=0.001)]).fit(known).stages[-1]
    # Scored by its coefficients: the model itself holds its session, which cannot always be sent to tasks.
    odds = F.lit(model.intercept)
    for name, weight in zip(FEATURES, model.coefficients):
        odds += F.col(name) * float(weight)
    return rows.where(F.col("month_key") == month).select("customer_id", (1 / (1 + F.exp(-odds))).alias("score"))


def run_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Scores for the June 2025 campaign."""
    p = run_sheet.PURCHASE_PROPENSITY
    return purchase_propensity(Tables(spark, root), as_int(p["MONTH"]), as_int(p["START_DAY"]), as_int(p["END_DAY"]),
                               p["EXCLUSION"])
