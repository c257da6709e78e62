"""Outreach and monitoring jobs against plain SQL and brute force, and reruns that replace what they cover."""

import pytest
from pyspark.sql import functions as F

from cardinal.operators.sinks import replace_partitions
from cardinal.plans import campaign_results as CR
from cardinal.plans import outreach as OU
from cardinal.plans import reports as RP
from cardinal.plans.runs import without_secrets
from tests.conftest import assert_same_rows

JOBS = [
    (OU.run_call_center_lists, OU.CALL_CENTER_LISTS_SQL),
    (OU.run_purchases_after_calls, OU.PURCHASES_AFTER_CALLS_SQL),
    (CR.run_campaign_results_by_provider_kind, CR.CAMPAIGN_RESULTS_BY_PROVIDER_KIND_SQL),
    (RP.run_inactive_customers_backfill, RP.INACTIVE_CUSTOMERS_BACKFILL_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def test_groups_follow_chains_of_contacts(spark):
    rows = [  # made-up contacts
        ("C5", "Ann@x.com ", None), ("C2", " ann@X.com", "1"), ("C9", None, " 1"), ("C9", "bob@x.com", None),
        ("C1", "bob@x.com", "  "), ("C3", "none", "2"), ("C4", "none", "  "), ("C4", "none", "  "), ("C6", "2@", None),
    ]
    got = OU.shared_contact_groups(spark.createDataFrame(rows, "customer_id string, email string, phone string"))
    assert sorted(map(tuple, got.collect())) == [
        ("C1", "C1", 4), ("C2", "C1", 4), ("C3", "C3", 1), ("C4", "C4", 1), ("C5", "C1", 4), ("C6", "C6", 1),
        ("C9", "C1", 4)]
    none = spark.createDataFrame([], "customer_id string, email string, phone string")
    assert OU.shared_contact_groups(none).count() == 0


def test_rerun_replaces_the_partitions_it_covers(spark, tmp_path):
    path, rows = str(tmp_path / "t"), spark.createDataFrame([(1, "a"), (2, "b"), (2, "c")], "m int, v string")

    def stored():
        return sorted(map(tuple, spark.read.schema("v string, m int").parquet(path).select("m", "v").collect()))

    assert replace_partitions(rows, path, ["m"], ["m="]) == 3
    assert replace_partitions(rows.where("v = 'b'"), path, ["m"], ["m=2"]) == 1
    assert stored() == [(1, "a"), (2, "b")]
    assert replace_partitions(rows.where("m = 3"), path, ["m"], ["m=1"]) == 0
    assert stored() == [(2, "b")]


def test_secrets_inside_nested_options_are_dropped(spark):
    # Made-up options; none of the values is a real credential.
    options = {"gpg": '{"passphrase": "a, \\"b\\"", "cipher": "AES"}', "mail": '{"to": "x", "smtp": {"Password": 1}}',
               "password": "p", "note": 'the "token": 5'}
    df = spark.createDataFrame([(options,)], "m map<string,string>")
    assert df.select(without_secrets(F.col("m"))).first()[0] == {
        "gpg": '{"cipher": "AES"}', "mail": '{"to": "x", "smtp": {}}', "note": 'the "token": 5'}
