"""Campaign results on small rows built here, one edge case per customer."""

import datetime as dt
import decimal

from cardinal.plans import campaign_results as CR
from cardinal.sources.tables import SCHEMAS, Tables

D = decimal.Decimal
T0 = dt.datetime(2025, 3, 1)
P = CR.CampaignResultsParams(month=202503, start_day=20250301, end_day=20250310, provider="VOXANDINA",
                             call_center="VOXANDINA", exclusion="07. WORKABLE BASE", kind="INACTIVE")


def _tables(spark):
    base = [
        ("C1", "A", 1, "VOXANDINA", "07. WORKABLE BASE", 202503),
        ("C2", "A", 2, "voxandina ", "07. workable base ", 202503),   # case and trailing spaces
        ("C3", "B", 3, "VOXANDINA", "07. WORKABLE BASE", 202503),
        ("C3", "B", 3, "VOXANDINA", "07. WORKABLE BASE", 202503),     # repeated base row
        ("C4", None, None, "VOXANDINA", "07. WORKABLE BASE", 202503),
        ("C5", "A", 1, "OTHER", "07. WORKABLE BASE", 202503),         # another centre
        ("C6", "A", 1, "VOXANDINA", "07. WORKABLE BASE", 202502),     # another month
    ]
    calls = [
        (1, "C1", 20250303, 202503, 5, "INACTIVE", "VOXANDINA"),
        (2, "C1", 20250309, 202503, 1, "INACTIVE", "VOXANDINA"),
        (3, "C1", 20250307, 202503, 1, "inactive ", "voxandina"),
        (3, "C1", 20250307, 202503, 1, "inactive ", "voxandina"),     # repeated call
        (4, "C2", 20250302, 202503, 0, "INACTIVE", "VOXANDINA"),      # unknown code
        (5, "C2", 20250302, 202503, None, "INACTIVE", "VOXANDINA"),   # null code
        (6, "C3", 20250302, 202503, 1, "RETENTION", "VOXANDINA"),     # other campaign kind
        (7, "C4", 20250302, 202502, 1, "INACTIVE", "VOXANDINA"),      # filed under another month
    ]
    codes = [(1, "CONTACTED", "SALE", "CARD"), (5, "NO ANSWER", None, "VOICEMAIL ")]
    moves = [
        (1, "C1", 20250302, D("30.00"), 1, "1"), (2, "C1", 20250302, D("20.00"), 1, "2 "),
        (3, "C1", 20250302, D("20.00"), 1, "4"), (4, "C2", 20250301, D("-5.00"), 1, "1"),
        (5, "C2", 20250310, D("10.00"), 1, "1"), (6, "C2", 20250305, D("1.00"), 2, "1"),
        (7, "C2", 20250305, D("1.00"), 1, "3"), (8, "C2", 20250305, None, 1, "1"),
        (9, "C3", 20250311, D("9.00"), 1, "1"), (10, "C3", 20250228, D("9.00"), 1, "1"),
    ]
    ib = spark.createDataFrame(base, SCHEMAS["inactive_base"])
    cf = spark.createDataFrame([(*c, "a", T0, T0, None) for c in calls], SCHEMAS["call_feedback"])
    fc = spark.createDataFrame(codes, SCHEMAS["feedback_codes"])
    cm = spark.createDataFrame([(m[0], m[1], m[2], m[2] // 100, T0, m[3], m[4], m[5], "x") for m in moves],
                               SCHEMAS["card_movements"])
    return Tables(spark, None, {"inactive_base": ib, "call_feedback": cf, "feedback_codes": fc, "card_movements": cm})


def test_campaign_results_edge_cases(spark):
    rows = sorted((tuple(r) for r in CR.campaign_results(_tables(spark), P).collect()), key=str)
    assert rows == sorted([
        # Lowest code, then earliest day among the calls with it; same-day purchase ties take the lowest amount.
        ("C1", "A", 1, "CONTACTED", "SALE", "CARD", "20250307", "20250302", D("20.00")),
        # Unknown and null codes leave the call columns null; a negative first-day amount does not count.
        ("C2", "A", 2, None, None, None, None, "20250310", D("10.00")),
        # Repeated base rows repeat; calls of another kind and purchases outside the range do not count.
        ("C3", "B", 3, None, None, None, None, None, None),
        ("C3", "B", 3, None, None, None, None, None, None),
        ("C4", None, None, None, None, None, None, None, None),
    ], key=str)


def test_calls_without_a_day_count_after_those_with_one(spark):
    calls = spark.createDataFrame([("C1", 5, None), ("C2", 1, None), ("C2", 5, 20250302), ("C3", 1, None), ("C3", 1, 20250304)],
                                  "customer_id string, feedback_code int, day_key int")
    codes = spark.createDataFrame([(1, "CONTACTED", "SALE", "CARD"), (5, "NO ANSWER", None, None)], SCHEMAS["feedback_codes"])
    got = {r.customer_id: (r.feedback_code, r.call_day) for r in CR.best_outcomes(calls, codes, ["customer_id"]).collect()}
    assert got == {"C1": (5, None), "C2": (1, None), "C3": (1, 20250304)}
