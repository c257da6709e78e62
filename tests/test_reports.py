import pytest

from cardinal.plans import reports as R
from cardinal.plans import run_sheet
from cardinal.sources.params import ParameterError
from cardinal.sources.tables import Tables
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.run_risk_snapshot, R.RISK_SNAPSHOT_SQL),
    (R.run_risk_latest, R.RISK_LATEST_SQL),
    (R.run_inactive_customers, R.INACTIVE_CUSTOMERS_SQL),
    (R.run_report_entry, R.RISK_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def test_distribution_extracts_round_trip(spark, root, tmp_path):
    out = str(tmp_path / "ex")
    manifest = R.run_distribution_extracts(spark, root, out_dir=out)
    assert_same_rows(manifest, R.DISTRIBUTION_EXTRACTS_SQL, root)
    t = Tables(spark, root)
    for label, table in run_sheet.DISTRIBUTION_MAPPING.items():
        back = spark.read.parquet(f"{out}/{label}")
        assert back.exceptAll(t[table]).count() == 0 and t[table].exceptAll(back).count() == 0


def test_monthly_close_counts(spark, root, tmp_path):
    df = R.run_monthly_close(spark, root, out_dir=str(tmp_path / "mc"))
    got = {r.label: (r.step, r.row_count) for r in df.collect()}
    con = duck(root)
    from cardinal.plans.campaign_results import CAMPAIGN_RESULTS_SQL
    want_cr = con.sql(f"SELECT count(*) FROM ({CAMPAIGN_RESULTS_SQL})").fetchall()[0][0]
    want_rs = con.sql(f"SELECT count(*) FROM ({R.RISK_SNAPSHOT_SQL})").fetchall()[0][0]
    assert got["CAMPAIGN_RESULTS"] == (2, want_cr)
    assert got["RISK_SNAPSHOT"] == (3, want_rs)
    assert got["CARDS"][0] == 1
    assert got["TOTAL"] == (None, sum(v[1] for k, v in got.items() if k != "TOTAL"))


def test_run_report_rejects_missing_before_reading(spark):
    t = Tables(spark, "/nonexistent-root")
    with pytest.raises(ParameterError, match="Missing parameters: DAYS, as_of"):
        R.run_report(spark, t, "CRM/inactive_customers", {"MONTH": "202503", "DAYS": None})


def test_bound_values_cannot_change_query(spark, root):
    from cardinal.sources.params import param_query

    scores = Tables(spark, root)["risk_scores"]
    # A made-up value that would widen the filter if it were pasted into the query text.
    hostile = "x' OR '1'='1' --"
    df = param_query(spark, "SELECT count(*) AS n FROM {t} WHERE customer_id = :ID", {"ID": hostile}, ["ID"], t=scores)
    assert df.first().n == 0


def test_run_report_other_processes(spark, root):
    t = Tables(spark, root)
    inactive = R.run_report(spark, t, "CRM/inactive_customers", run_sheet.INACTIVE_CUSTOMERS)
    assert_same_rows(inactive, R.INACTIVE_CUSTOMERS_SQL, root)
    from cardinal.plans.campaign_results import CAMPAIGN_RESULTS_SQL
    assert_same_rows(R.run_report(spark, t, "CRM/campaign_results", run_sheet.CAMPAIGN_RESULTS), CAMPAIGN_RESULTS_SQL,
                     root)
    with pytest.raises(KeyError):
        R.run_report(spark, t, "CRM/unknown", {})


def test_monthly_close_stops_on_failure_unless_told(spark, root, tmp_path):
    log = str(tmp_path / "runlog")
    spark.conf.set("spark.cardinal.runLog", log)
    try:
        t = Tables(spark, root)
        params = [{"MAPPING": run_sheet.DISTRIBUTION_MAPPING}, {"MONTH": "202503"}, dict(run_sheet.RISK_SNAPSHOT)]
        with pytest.raises(ParameterError):
            R.monthly_close(spark, t, params, {}, str(tmp_path / "a"))
        from cardinal.plans.runs import read_run_log_json

        records = read_run_log_json(spark, log).collect()
        assert sorted((r.process_id, r.status) for r in records) == [
            ("CRM/campaign_results", "error"), ("GOV/distribution_extracts", "success")]
        counts = R.monthly_close(spark, t, params, {}, str(tmp_path / "b"), continue_on_error=True)
        labels = [label for _, label, _ in counts]
        assert "CAMPAIGN_RESULTS" not in labels and "RISK_SNAPSHOT" in labels and labels[-1] == "TOTAL"
    finally:
        spark.conf.unset("spark.cardinal.runLog")


def test_campaign_results_job_records_its_run(spark, root, tmp_path):
    from cardinal.plans import campaign_results as CR

    log = str(tmp_path / "runlog")
    spark.conf.set("spark.cardinal.runLog", log)
    try:
        n = CR.run_campaign_results(spark, root, out_dir=str(tmp_path / "cr")).count()
        from cardinal.plans.runs import read_run_log_json

        rec = read_run_log_json(spark, log).first()
        assert (rec.process_id, rec.status, rec.row_count) == ("CRM/campaign_results", "success", n)
        assert rec.duration_seconds >= 0 and '"PROVIDER": "VOXANDINA"' in rec.parameters_json
    finally:
        spark.conf.unset("spark.cardinal.runLog")


def test_monthly_close_matches_sql(spark, root, tmp_path):
    assert_same_rows(R.run_monthly_close(spark, root, out_dir=str(tmp_path / "mc2")), R.MONTHLY_CLOSE_SQL, root)


def test_monthly_close_backfill_matches_sql(spark, root, tmp_path):
    assert_same_rows(R.run_monthly_close_backfill(spark, root, out_dir=str(tmp_path / "mcb")),
                     R.MONTHLY_CLOSE_BACKFILL_SQL, root)


def test_command_line_runs_a_process(spark, root, tmp_path, capsys):
    from cardinal.__main__ import main

    out = str(tmp_path / "cli")
    spark.conf.set("spark.cardinal.runLog", str(tmp_path / "log"))
    try:
        assert main(["MODELS/risk", "--root", root, "--out", out, "--param", "MONTH=202503"], spark=spark) == 0
        assert_same_rows(spark.read.parquet(out), R.RISK_SNAPSHOT_SQL, root)
        assert "rows written" in capsys.readouterr().out
        with pytest.raises(ParameterError):
            main(["CRM/inactive_customers", "--root", root, "--out", out + "2", "--param", "MONTH=202503"], spark=spark)
    finally:
        spark.conf.unset("spark.cardinal.runLog")
