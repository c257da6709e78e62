
from cardinal.plans import campaign_results as cr
from cardinal.plans import run_sheet
from cardinal.sources.tables import Tables
from tests.conftest import assert_same_rows


def test_best_call_outcome_matches_sql(spark, root):
    assert_same_rows(cr.run_best_call_outcome(spark, root), cr.BEST_CALL_OUTCOME_SQL, root)


def test_first_purchase_matches_sql(spark, root):
    assert_same_rows(cr.run_first_purchase(spark, root), cr.FIRST_PURCHASE_SQL, root)


def test_campaign_results_matches_sql(spark, root):
    df = cr.campaign_results(Tables(spark, root), cr.params_from(run_sheet.CAMPAIGN_RESULTS))
    assert_same_rows(df, cr.CAMPAIGN_RESULTS_SQL, root, cr.RESULT_COLUMNS)


def test_all_centers_matches_sql(spark, root):
    assert_same_rows(cr.run_campaign_results_all_centers(spark, root), cr.CAMPAIGN_RESULTS_ALL_CENTERS_SQL, root)


def test_backfill_matches_sql_and_reruns_one_month(spark, root, tmp_path):
    out = str(tmp_path / "bf")
    df = cr.run_campaign_results_backfill(spark, root, out_dir=out)
    assert_same_rows(df, cr.CAMPAIGN_RESULTS_BY_MONTH_SQL, root)
    before = {r.month_key: r["count"] for r in df.groupBy("month_key").count().collect()}
    again = cr.run_campaign_results_backfill(spark, root, months=[202503], out_dir=out)
    after = {r.month_key: r["count"] for r in again.groupBy("month_key").count().collect()}
    assert before == after


def test_outcome_summary_matches_sql(spark, root):
    assert_same_rows(cr.run_campaign_outcome_summary(spark, root), cr.CAMPAIGN_OUTCOME_SUMMARY_SQL, root)
