import datetime as dt

from cardinal.plans import consent as CM
from cardinal.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, bag

T = dt.datetime(2025, 3, 1, 9)


def test_consent_master_matches_sql(spark, root, tmp_path):
    assert_same_rows(CM.run_consent_master_upsert(spark, root, out_dir=str(tmp_path / "cm")), CM.CONSENT_MASTER_SQL,
                     root)


def test_merge_latest_wins_and_rerun_is_noop(spark, tmp_path):
    master = CM.ConsentMaster(spark, str(tmp_path / "m"))
    first = spark.createDataFrame([(1, "00000001", "y", T, "APP"), (2, "000000002", "y", T, "WEB")],
                                  SCHEMAS["contact_consent"])
    assert master.merge(first)
    assert not master.merge(first) and master.version() == 1
    later = spark.createDataFrame([
        (1, "00000001", "n", T + dt.timedelta(days=1), "WEB"),   # a later change wins
        (2, "000000002", "N ", T, "BRANCH"),                      # same time: withdrawal beats consent
        (1, "1", "y", T, "APP"),                                  # a new document, number without zeros
    ], SCHEMAS["contact_consent"])
    assert master.merge(later)
    got = bag(tuple(r) for r in master.current().collect())
    assert got == bag([(1, "00000001", "n", T + dt.timedelta(days=1), "WEB"), (2, "000000002", "N ", T, "BRANCH"),
                       (1, "1", "y", T, "APP")])


def test_merge_rewrites_only_changed_buckets(spark, root, tmp_path):
    folder = tmp_path / "m"
    master = CM.ConsentMaster(spark, str(folder), buckets=16)
    rows = spark.read.parquet(f"{root}/contact_consent.parquet")
    assert master.merge(rows) == 16
    before = {f: f.stat().st_mtime_ns for f in folder.rglob("*.parquet")}
    # Made-up changes: one new document, one withdrawal, and a row that is older than the known one.
    known = master.current().orderBy("doc_type", "doc_number").limit(2).collect()
    changes = [(1, "99999999", "y", T, "APP"), (*known[0][:2], "n", dt.datetime(2030, 1, 1), "WEB"),
               (*known[1][:2], "n", dt.datetime(2000, 1, 1), "WEB")]
    updates = spark.createDataFrame(changes, SCHEMAS["contact_consent"])
    want = bag(tuple(r) for r in CM.latest_consent(rows.unionByName(updates)).collect())
    again = CM.ConsentMaster(spark, str(folder))  # finds the number of buckets by itself
    assert 1 <= again.merge(updates) <= 2 and again.version() == 2
    assert bag(tuple(r) for r in again.current().collect()) == want
    assert {f: f.stat().st_mtime_ns for f in before} == before
    assert len(list((folder / "version=2").glob("bucket=*"))) <= 2
