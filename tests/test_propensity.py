"""Models on activity made up for the test, where who buys, and what, follows a known pattern."""

import datetime as dt
import decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cardinal.plans import models
from cardinal.plans.propensity import months_before, purchase_propensity
from cardinal.sources.tables import SCHEMAS

MOMENT = dt.datetime(2025, 1, 1)
FIRST = dt.date(2025, 1, 1)
TARGET = {"month": 202506, "start_day": 20250601, "end_day": 20250616, "exclusion": "07. WORKABLE BASE"}


def _movement(number, customer, day, amount=10, category=1, business="1"):
    return number, customer, int(f"{day:%Y%m%d}"), int(f"{day:%Y%m}"), MOMENT, decimal.Decimal(amount), category, business, "shop"


def _auc(scores, bought):
    yes, no = scores[bought], scores[~bought]
    return float(np.mean((yes[:, None] > no) + 0.5 * (yes[:, None] == no)))


@pytest.fixture(scope="module")
def shoppers():
    """Movements of 600 customers who buy every 100, every 20 or every 5 days on average, and the base."""
    chance = np.random.Generator(np.random.PCG64(7))
    rows = []
    for i in range(600):
        for day in np.flatnonzero(chance.random(181) < (0.01, 0.05, 0.2)[i % 3]):
            rows.append(_movement(len(rows), f"C{i}", FIRST + dt.timedelta(int(day))))
    base = [(f"C{i}", "A", 1, "X", "07. Workable base ", month) for i in range(600) for month in range(202501, 202507)]
    return rows, base + [("NEW", "A", 1, "X", "07. WORKABLE BASE", 202506), (None, "A", 1, "X", "07. WORKABLE BASE", 202506)]


def _scores(spark, rows, base):
    tables = {"card_movements": spark.createDataFrame(rows, SCHEMAS["card_movements"]),
              "inactive_base": spark.createDataFrame(base, SCHEMAS["inactive_base"])}
    got = purchase_propensity(tables, **TARGET).collect()
    assert len({r.customer_id for r in got}) == len(got)
    return {r.customer_id: r.score for r in got}


def test_likely_buyers_score_higher(spark, shoppers):
    rows, base = shoppers
    got = _scores(spark, rows, base)
    assert set(got) == {f"C{i}" for i in range(600)} | {"NEW"}
    buyers = {r[1] for r in rows if 20250601 <= r[2] <= 20250616}
    names = sorted(got)
    scores, bought = np.array([got[n] for n in names]), np.array([n in buyers for n in names])
    counts = np.array([sum(r[1] == n and r[2] < 20250601 for r in rows) for n in names])
    assert _auc(scores, bought) > max(0.8, _auc(counts, bought) - 0.03)
    assert abs(scores.mean() - bought.mean()) < 0.05
    assert got["NEW"] < 0.3


def test_the_campaign_itself_and_repeats_move_no_score(spark, shoppers):
    rows, base = shoppers
    before = _scores(spark, rows, base)
    after = _scores(spark, [r for r in rows if r[2] < 20250601] * 2, base + base[:50])
    assert before.keys() == after.keys()
    assert max(abs(before[c] - after[c]) for c in before) < 1e-6


def test_scores_in_a_session_that_has_observed_a_result(spark, shoppers):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows, base = shoppers
    assert len(_scores(spark, rows[:500], base)) == 601


def test_nothing_to_learn_from(spark, shoppers):
    with pytest.raises(ValueError, match="to learn from"):
        _scores(spark, shoppers[0][:10], [r for r in shoppers[1] if r[5] == 202506])


def test_months_before():
    assert months_before(20250601, 3) == 20250301
    assert months_before(20250116, 2) == 20241116


def test_store_model_learns_where_customers_spend(spark):
    """Each customer always spends in one business line, and the store follows from it."""
    stores = {"1": "HYPERMARKET", "2": "SUPERMARKET", "4": "EXPRESS"}
    rows, labels = [], []
    for i in range(150):
        line = "124"[i % 3]
        for week in range(12):
            day = dt.date(2025, 1, 6) + dt.timedelta(7 * week)
            rows.append(_movement(len(rows), f"C{i}", day, 50, business=line))
            if week > 1:
                labels.append((f"C{i}", int(f"{day:%Y%m%d}"), stores[line], 0, 1, 0.5, MOMENT))
    metrics = models.store_recommendation_model({
        "card_movements": spark.createDataFrame(rows, SCHEMAS["card_movements"]),
        "store_preference": spark.createDataFrame(labels, SCHEMAS["store_preference"])}).metrics
    assert metrics["majority_share"] < 0.4 and metrics["holdout_accuracy"] > 0.95


def test_risk_model_learns_from_cash_advances(spark):
    """Every movement of category 2 costs forty points."""
    rows, labels = [], []
    for i in range(120):
        for month in range(1, 7):
            advances = (i + month) % 6
            for k in range(advances + 2):
                rows.append(_movement(len(rows), f"C{i}", dt.date(2025, month, 1 + k), 20, category=2 if k < advances else 1))
            labels.append((f"C{i}", 202500 + month, 800.0 - 40 * advances, "v1", MOMENT))
    run = models.risk_score_model({"card_movements": spark.createDataFrame(rows, SCHEMAS["card_movements"]),
                                   "risk_scores": spark.createDataFrame(labels, SCHEMAS["risk_scores"])})
    assert run.metrics["holdout_rmse"] < 0.2 * run.metrics["baseline_rmse"]
    assert run.predictions.where(F.col("risk_score").isNull()).isEmpty()
