"""The models upstream of the store-preference and risk-score tables, trained with Spark ML.

Both learn from card activity only and are evaluated on held-out later periods (train on the
earlier weeks or months, score the later ones), so the reported figures are out-of-time.

* ``store_recommendation_model``: weekly preferred store format per customer from the spend mix
  over business lines in the four weeks before each Monday (multinomial logistic regression).
* ``risk_score_model``: monthly risk score per customer from that month's movement profile
  (counts and amounts per category, refunds, cash advances, fees; linear regression clipped to
  the score range).

Features are built with grouped aggregates and per-customer windows over weekly or monthly
rows (a handful per customer), so no customer's raw movements are gathered in one task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.plans.campaign_results import PURCHASE_CATEGORY
from cardinal.plans.reports import risk_latest
from cardinal.sources.tables import Tables

BUSINESS_LINES = ("1", "2", "3", "4", "5", "6")
MOVEMENT_CATEGORIES = (1, 2, 3, 4, 5)
# Valid range of risk scores.
SCORE_MIN, SCORE_MAX = 150.0, 999.0
TRAILING_WEEKS = 4


@dataclass
class ModelRun:
    predictions: DataFrame
    metrics: dict[str, float]


def _week_index(day: F.Column) -> F.Column:
    """Weeks since 1970-01-05 (a Monday) of a date."""
    return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 5))) / 7).cast("int")


def weekly_spend_features(movements: DataFrame, weeks: DataFrame) -> DataFrame:
    """Spend per business line over the ``TRAILING_WEEKS`` weeks before each (customer, week) of
    ``weeks`` (distinct pairs), as ``log1p`` of the amount.

    Weekly spend is one hash aggregate of conditional sums. The target weeks join the weekly rows as
    zero rows, so one window per customer (a few dozen weekly rows) sums the trailing weeks and no
    join back is needed.
    """
    # Purchases of every business line, each movement once.
    buys = movements.where((F.col("category") == PURCHASE_CATEGORY) & (F.col("amount") > 0)).select(
        "movement_id", "customer_id", F.trim("business").alias("business"), "amount",
        _week_index(F.to_date(F.col("day_key").cast("string"), "yyyyMMdd")).alias("_w")).distinct()
    amount = F.col("amount").cast("double")
    spend = buys.groupBy("customer_id", "_w").agg(
        *[F.sum(F.when(F.col("business") == b, amount).otherwise(0.0)).alias(f"b{b}") for b in BUSINESS_LINES])
    targets = weeks.select("customer_id", "week_key",
                           _week_index(F.to_date(F.col("week_key").cast("string"), "yyyyMMdd")).alias("_w"),
                           *[F.lit(0.0).alias(f"b{b}") for b in BUSINESS_LINES])
    both = spend.withColumn("week_key", F.lit(None).cast("int")).unionByName(targets)
    w = Window.partitionBy("customer_id").orderBy("_w").rangeBetween(-TRAILING_WEEKS, -1)
    rolled = both.select("customer_id", "week_key", *[
        F.log1p(F.greatest(F.coalesce(F.sum(f"b{b}").over(w), F.lit(0.0)), F.lit(0.0))).alias(f"spend_{b}")
        for b in BUSINESS_LINES])
    return rolled.where(F.col("week_key").isNotNull())


def store_recommendation_model(tables: Tables, holdout_fraction: float = 0.25) -> ModelRun:
    """Train on earlier weeks of the store-preference labels, score every labelled week."""
    labels = tables["store_preference"].where(F.col("recommendation").isNotNull()).select(
        "customer_id", "week_key", F.upper(F.trim("recommendation")).alias("actual")).dropDuplicates(
        ["customer_id", "week_key", "actual"])
    feats = weekly_spend_features(tables["card_movements"], labels.select("customer_id", "week_key").distinct())
    data = labels.join(feats, ["customer_id", "week_key"])
    weeks = sorted(r.week_key for r in labels.select("week_key").distinct().collect())
    cut = weeks[max(1, int(len(weeks) * (1 - holdout_fraction))) - 1] if weeks else 0
    # The optimiser passes over the training rows many times: keep the features, do not rebuild them.
    data = data.withColumn("is_holdout", F.col("week_key") > cut).persist(StorageLevel.MEMORY_AND_DISK)
    indexer = StringIndexer(inputCol="actual", outputCol="label", handleInvalid="keep")
    features = VectorAssembler(inputCols=[f"spend_{b}" for b in BUSINESS_LINES], outputCol="features")
    lr = LogisticRegression(family="multinomial", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[indexer, features, lr]).fit(data.where(~F.col("is_holdout")))
    to_label = IndexToString(inputCol="prediction", outputCol="recommendation",
                             labels=model.stages[0].labelsArray[0])
    scored = to_label.transform(model.transform(data))
    out = scored.select("customer_id", "week_key", "recommendation",
                        F.array_max(vector_to_array("probability")).alias("score"), "actual", "is_holdout")
    held = out.where("is_holdout").agg(
        F.avg((F.col("recommendation") == F.col("actual")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("rows")).first()
    majority = out.where("is_holdout").groupBy("actual").count().orderBy(F.desc("count")).first()
    metrics = {"holdout_accuracy": float(held.accuracy or 0.0), "holdout_rows": float(held.rows),
               "majority_share": float(majority["count"]) / held.rows if majority and held.rows else 0.0}
    return ModelRun(out, metrics)


def monthly_activity_features(movements: DataFrame) -> DataFrame:
    """Per (customer, booking month): movement counts and amounts by category, negatives and merchants."""
    m = movements.select("movement_id", "customer_id", "month_key", "category", "amount").distinct()
    aggs = []
    for c in MOVEMENT_CATEGORIES:
        hit = F.col("category") == c
        aggs += [F.count_if(hit).cast("double").alias(f"n_{c}"),
                 F.log1p(F.coalesce(F.sum(F.when(hit, F.abs(F.col("amount").cast("double")))), F.lit(0.0)))
                 .alias(f"amt_{c}")]
    aggs += [F.count_if(F.col("amount") < 0).cast("double").alias("n_negative"),
             F.log1p(F.count(F.lit(1)).cast("double")).alias("n_all")]
    return m.groupBy("customer_id", "month_key").agg(*aggs)


def risk_score_model(tables: Tables, holdout_months: int = 2, version: str = "cardinal-linear-1",
                     scored_at: dt.datetime | None = None) -> ModelRun:
    """Train on earlier months of the latest risk scores, score every customer-month with activity."""
    feats = monthly_activity_features(tables["card_movements"])
    labels = risk_latest(tables["risk_scores"]).where(F.col("risk_score").isNotNull()).select(
        "customer_id", "month_key", F.col("risk_score").alias("actual"))
    months = sorted(r.month_key for r in labels.select("month_key").distinct().collect())
    cut = months[-holdout_months - 1] if len(months) > holdout_months else (months[0] if months else 0)
    data = feats.join(labels, ["customer_id", "month_key"], "left").withColumn(
        "is_holdout", F.col("month_key") > cut).persist(StorageLevel.MEMORY_AND_DISK)
    cols = [c for c in feats.columns if c not in ("customer_id", "month_key")]
    assembler = VectorAssembler(inputCols=cols, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.1, maxIter=50)
    model = Pipeline(stages=[assembler, lr]).fit(data.where(~F.col("is_holdout") & F.col("actual").isNotNull()))
    when = scored_at or dt.datetime(2025, 1, 1)
    out = model.transform(data).select(
        "customer_id", "month_key",
        F.least(F.lit(SCORE_MAX), F.greatest(F.lit(SCORE_MIN), F.col("prediction"))).alias("risk_score"),
        F.lit(version).alias("model_version"), F.lit(when).cast("timestamp_ntz").alias("scored_at"),
        "actual", "is_holdout")
    train_mean = data.where(~F.col("is_holdout") & F.col("actual").isNotNull()).agg(F.avg("actual")).first()[0]
    held = out.where(F.col("is_holdout") & F.col("actual").isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col("risk_score") - F.col("actual"), 2))).alias("rmse"),
        F.sqrt(F.avg(F.pow(F.lit(train_mean) - F.col("actual"), 2))).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("rows")).first()
    metrics = {"holdout_rmse": float(held.rmse or 0.0), "baseline_rmse": float(held.baseline_rmse or 0.0),
               "holdout_rows": float(held.rows)}
    return ModelRun(out, metrics)


def run_store_recommendation_model(spark: SparkSession, root: str) -> DataFrame:
    return store_recommendation_model(Tables(spark, root)).predictions


def run_risk_score_model(spark: SparkSession, root: str) -> DataFrame:
    return risk_score_model(Tables(spark, root)).predictions
