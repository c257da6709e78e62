from pyspark.sql import functions as F

from cardinal.plans import models as M
from cardinal.sources.jdbc import jdbc_options
from cardinal.sources.tables import Tables
from tests.conftest import data_root


def test_store_recommendation_model_held_out(spark):
    run = M.store_recommendation_model(Tables(spark, data_root("sf0.01")))
    m = run.metrics
    assert m["holdout_rows"] > 0
    # Out-of-time accuracy is at least that of always naming the most common store.
    assert m["holdout_accuracy"] >= m["majority_share"] - 0.02
    p = run.predictions
    assert p.where(F.col("score").isNull() | (F.col("score") > 1) | (F.col("score") <= 0)).count() == 0
    assert p.select("customer_id", "week_key", "actual").distinct().count() == p.count()


def test_risk_score_model_held_out(spark):
    run = M.risk_score_model(Tables(spark, data_root("sf0.01")))
    m = run.metrics
    assert m["holdout_rows"] > 0
    # Out-of-time error is no worse than predicting the training mean (within 2%).
    assert m["holdout_rmse"] <= m["baseline_rmse"] * 1.02
    bad = run.predictions.where((F.col("risk_score") < 150) | (F.col("risk_score") > 999)).count()
    assert bad == 0


def test_weekly_features_use_only_earlier_weeks(spark):
    import datetime as dt
    import decimal

    from cardinal.sources.tables import SCHEMAS

    t0 = dt.datetime(2025, 3, 1)
    mv = spark.createDataFrame([
        (1, "A", 20250303, 202503, t0, decimal.Decimal("100.00"), 1, "1", "m"),   # in week of 03-03
        (2, "A", 20250310, 202503, t0, decimal.Decimal("50.00"), 1, "2", "m"),    # in week of 03-10
    ], SCHEMAS["card_movements"])
    weeks = spark.createDataFrame([("A", 20250310)], "customer_id string, week_key int")
    row = M.weekly_spend_features(mv, weeks).first()
    assert abs(row.spend_1 - __import__("math").log1p(100.0)) < 1e-9
    assert row.spend_2 == 0.0


def test_jdbc_options_split_ranges():
    o = jdbc_options("dbo.calls", "call_id", 16, 100, 100)
    assert o["numPartitions"] == "16" and o["lowerBound"] == "100" and o["upperBound"] == "101"
    assert o["partitionColumn"] == "call_id"
