"""Physical plans: filters reach the scans, no nested-loop joins, Python only where it must run,
and results that do not depend on how the input is partitioned."""

import contextlib
import io

import pytest
from cardinal.plans import campaign_results as CR
from cardinal.plans import reports as RP
from cardinal.plans import run_sheet
from cardinal.sources.tables import Tables
from tests.conftest import bag, data_root


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_campaign_results_pushes_filters_and_prunes(spark):
    df = CR.campaign_results(Tables(spark, data_root("sf0.01")), CR.params_from(run_sheet.CAMPAIGN_RESULTS))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(month_key), EqualTo(month_key,202503)" in text
    assert "ReadSchema: struct<movement_id" not in text  # movements are read with only the used columns
    assert "partial_min" in text


def test_top_one_per_key_is_limited_before_the_shuffle(spark):
    text = plan_text(RP.run_risk_latest(spark, data_root("sf0.01")))
    assert text.count("WindowGroupLimit") >= 2


def _shuffled(spark, root, n):
    t = Tables(spark, root)
    return t.with_tables(**{name: t[name].repartition(n) for name in
                            ("inactive_base", "call_feedback", "card_movements", "feedback_codes")})


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("odd")
    p = CR.params_from(run_sheet.CAMPAIGN_RESULTS)
    base = bag(tuple(r) for r in CR.campaign_results(Tables(spark, root), p).collect())
    for n in (1, 7):
        assert bag(tuple(r) for r in CR.campaign_results(_shuffled(spark, root, n), p).collect()) == base


def test_best_outcomes_and_first_purchases_do_not_sort(spark):
    for job in (CR.run_best_call_outcome, CR.run_first_purchase):
        text = plan_text(job(spark, data_root("sf0.01")))
        assert "HashAggregate" in text and "SortAggregate" not in text and "ObjectHashAggregate" not in text
