import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardinal.plans import audience as A
from cardinal.plans import audience_jobs as J
from cardinal.sources.params import ParameterError
from tests.conftest import assert_same_rows

CASES = [
    (J.run_audience_segments, A.AUDIENCE_SEGMENTS_SQL),
    (J.run_audience_consent, A.AUDIENCE_CONSENT_SQL),
    (J.run_campaign_header, A.CAMPAIGN_HEADER_SQL),
    (J.run_audience_contactability, A.AUDIENCE_CONTACTABILITY_SQL),
    (J.run_campaign_tracking, A.CAMPAIGN_TRACKING_SQL),
    (J.run_channel_bases, A.CHANNEL_BASES_SQL),
    (J.run_campaign_lists, A.CAMPAIGN_LISTS_SQL),
    (J.run_customer_consent, A.CUSTOMER_CONSENT_SQL),
    (J.run_dnc_matches, A.DNC_MATCHES_SQL),
    (J.run_contactable_base, A.CONTACTABLE_BASE_SQL),
    (J.run_next_campaign_ids, A.NEXT_CAMPAIGN_IDS_SQL),
    (J.run_duplicate_campaign_registrations, A.DUPLICATE_CAMPAIGN_REGISTRATIONS_SQL),
    (J.run_audience_all_weeks, A.AUDIENCE_ALL_WEEKS_SQL),
    (J.run_campaign_conversion, A.CAMPAIGN_CONVERSION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def test_campaign_audience_end_to_end(spark, root, tmp_path):
    out = str(tmp_path / "run")
    lists = J.run_campaign_audience(spark, root, out_dir=out)
    assert_same_rows(lists, A.CAMPAIGN_LISTS_SQL, root)
    manifest = {r.label: r.row_count for r in spark.read.parquet(f"{out}/manifest").collect()}
    assert manifest == {r.label: r["count"] for r in lists.groupBy("label").count().collect()}
    headers = spark.read.parquet(f"{out}/ledger/headers")
    assert headers.count() == 1
    assert_same_rows(spark.read.parquet(f"{out}/ledger/tracking").select(*A.TRACKING_COLUMNS),
                     A.CAMPAIGN_TRACKING_SQL, root)


def test_restart_registers_once(spark, root, tmp_path):
    out = str(tmp_path / "restart")
    rows = J.run_campaign_audience_restart(spark, root, out_dir=out)
    assert_same_rows(rows, A.CAMPAIGN_TRACKING_SQL, root)
    assert spark.read.parquet(f"{out}/ledger/headers").count() == 1


def test_weekly_series_takes_consecutive_ids(spark, root, tmp_path):
    df = J.run_weekly_audience_series(spark, root, out_dir=str(tmp_path / "series")).orderBy("week_key").collect()
    first = J.run_campaign_header(spark, root).first().campaign_id
    n = int(first[-3:])
    assert [r.campaign_id for r in df] == [f"CM2503{n + i:03d}" for i in range(5)]
    assert df[-1].start_day == "20250401" and df[-1].month_key == 202503


def test_header_edge_cases(spark):
    schema = A.HEADER_SCHEMA
    empty = spark.createDataFrame([], schema)
    h = A.campaign_header(empty, dt.datetime(2024, 1, 31, 9)).first()
    assert (h.campaign_id, h.start_day, h.end_day) == ("CM2401001", "20240201", "20240216")
    nine = spark.createDataFrame([(202401, "CM2401009")], "month_key int, campaign_id string")
    assert A.campaign_header(nine, dt.datetime(2024, 1, 8)).first().campaign_id == "CM2401010"
    full = spark.createDataFrame([(202401, "CM2401999")], "month_key int, campaign_id string")
    with pytest.raises(Exception):
        A.campaign_header(full, dt.datetime(2024, 1, 8)).first()


def test_missing_parameters_reported_together():
    with pytest.raises(ParameterError) as e:
        J.params_from({"MONTH": None, "WEEK": ""})
    assert str(e.value) == "Missing parameters: MONTH, as_of"


def test_consent_second_lookup_wins(spark):
    seg = spark.createDataFrame([("S", "2000000019", "R")], "segment string, customer_id string, recommendation string")
    consent = spark.createDataFrame(
        [(1, "00000019", "y"), (2, "000000019", "n")], "doc_type int, doc_number string, consent_flag string")
    assert A.audience_consent(seg, consent).count() == 0
    consent2 = spark.createDataFrame(
        [(1, "00000019", "n"), (2, "000000019", "Y  ")], "doc_type int, doc_number string, consent_flag string")
    assert A.audience_consent(seg, consent2).count() == 1
    consent3 = spark.createDataFrame(
        [(1, "00000019", "y"), (1, "00000019", None)], "doc_type int, doc_number string, consent_flag string")
    assert A.audience_consent(seg, consent3).count() == 0


def test_conversion_by_group_matches_sql(spark, root):
    assert_same_rows(J.run_campaign_conversion_by_group(spark, root), J.CAMPAIGN_CONVERSION_BY_GROUP_SQL, root)


def test_no_do_not_contact_customer_reaches_a_list(spark, root):
    from cardinal.sources.tables import Tables

    t = Tables(spark, root)
    dnc = t["do_not_contact"]
    docs = {r[0] for r in dnc.select(F.right("doc_number", F.lit(8))).where("doc_number IS NOT NULL").collect()}
    alts = {r[0] for r in dnc.select("alt_value").where("alt_value IS NOT NULL").collect()}
    reached = {r.customer_id for r in J.run_channel_bases(spark, root).select("customer_id").distinct().collect()}
    assert reached and not any(c[-8:] in docs or c[-8:] in alts for c in reached)


def test_suppression_audit_matches_sql(spark, root):
    assert_same_rows(J.run_suppression_audit(spark, root), A.SUPPRESSION_AUDIT_SQL, root)


def test_weekly_series_matches_sql(spark, root, tmp_path):
    assert_same_rows(J.run_weekly_audience_series(spark, root, out_dir=str(tmp_path / "ws")),
                     A.WEEKLY_AUDIENCE_SERIES_SQL, root)
