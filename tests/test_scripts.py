"""Reports that are SQL scripts. The scripts and their parameter values are made up for these tests."""

import json

import pytest

from cardinal.plans import run_sheet
from cardinal.plans import scripts as S
from cardinal.plans.runs import read_run_log_json
from cardinal.sources.params import ParameterError
from tests.conftest import assert_same_rows, data_root


@pytest.fixture
def run_log(spark, tmp_path):
    path = str(tmp_path / "log")
    spark.conf.set("spark.cardinal.runLog", path)
    yield path
    spark.conf.unset("spark.cardinal.runLog")


def script(sql, **settings):
    return S.Script("TEST/script", "Script", sql, **{"outputs": {"OUT": "out"}, **settings})


def test_customer_activity_matches_sql(spark, root, tmp_path, run_log):
    got = S.run_customer_activity(spark, root, str(tmp_path / "out"))
    assert_same_rows(got, S.CUSTOMER_ACTIVITY_SQL, root)
    record = read_run_log_json(spark, run_log).first()
    assert (record.process_id, record.status, record.row_count) == ("CRM/customer_activity", "success", got.count())
    assert json.loads(record.parameters_json) == run_sheet.CUSTOMER_ACTIVITY


def test_missing_parameters_fail_before_anything_is_read(spark, tmp_path, run_log):
    sql = """CREATE TEMPORARY VIEW out AS SELECT ':quoted', ":double", 'it''s :this' AS `:name` -- :comment
             /* :block ; */ FROM card_movements WHERE month_key = :ZETA AND customer_id = :ALPHA AND day_key > :GIVEN
             AND CAST(movement_id AS STRING) <> :NOTHING AND merchant_name <> :today;"""
    report = script(sql)
    assert report.parameters == ["ALPHA", "GIVEN", "NOTHING", "ZETA", "today"]
    with pytest.raises(ParameterError, match="^Missing parameters: ALPHA, NOTHING, ZETA$"):
        S.run_script(spark, str(tmp_path / "no tables here"), report, {"GIVEN": "", "NOTHING": None}, str(tmp_path / "out"))
    assert read_run_log_json(spark, run_log).first().status == "error"


@pytest.mark.parametrize("value", ["it's", "'; DROP VIEW out; --", "/* ", "", 'say "no"', ":OTHER", "back\\slash"])
def test_values_stay_data(spark, tmp_path, run_log, value):
    report = script("CREATE TEMPORARY VIEW first AS SELECT :VALUE AS v;\nCREATE TEMPORARY VIEW out AS SELECT v FROM first -- the end")
    got = S.run_script(spark, data_root("odd"), report, {"VALUE": value}, str(tmp_path / "out"))
    assert [r.v for r in got["OUT"].collect()] == [value]


def test_outputs_are_written_apart_and_empty_ones_not_at_all(spark, tmp_path, run_log):
    sql = """CREATE TEMPORARY VIEW numbers AS SELECT id, uuid() AS name FROM range(10);
             CREATE TEMPORARY VIEW low AS SELECT * FROM numbers WHERE id < 5;
             CREATE TEMPORARY VIEW same AS SELECT * FROM numbers;
             CREATE TEMPORARY VIEW none AS SELECT id FROM numbers WHERE id > 10;"""
    report = script(sql, outputs={"LOW": "low", "ALL": "same", "NONE": "none"}, keep=("numbers",))
    got = S.run_script(spark, data_root("odd"), report, {}, str(tmp_path / "out"))
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["ALL", "LOW"]
    assert got["NONE"].count() == 0 and got["NONE"].columns == ["id"]
    # Kept views are computed once, so both outputs hold the same random names.
    assert got["LOW"].join(got["ALL"], ["id", "name"]).count() == 5
    assert read_run_log_json(spark, run_log).first().row_count == 15


def test_runs_do_not_see_each_other(spark, tmp_path, run_log):
    report = script("CREATE TEMPORARY VIEW out AS SELECT 1 AS n;")
    for run in ("first", "second"):
        S.run_script(spark, data_root("odd"), report, {}, str(tmp_path / run))
    assert not spark.catalog.tableExists("out")


def test_failed_statement_is_recorded(spark, tmp_path, run_log):
    with pytest.raises(Exception, match="nowhere"):
        S.run_script(spark, data_root("odd"), script("CREATE TEMPORARY VIEW out AS SELECT * FROM nowhere;"), {}, str(tmp_path / "out"))
    record = read_run_log_json(spark, run_log).first()
    assert record.status == "error" and "nowhere" in record.error_message


def test_command_line_runs_a_report_folder(spark, tmp_path, run_log, capsys):
    from cardinal.__main__ import main

    root, params = data_root("odd"), ["--param", "MONTH=202503", "--param", "AS_OF=2025-04-15"]
    assert main([f"{run_sheet.REPORTS}/customer_activity", "--root", root, "--out", str(tmp_path / "cli"), *params], spark=spark) == 0
    got = spark.read.parquet(str(tmp_path / "cli" / "INACTIVE"))
    assert_same_rows(got, f"SELECT customer_id, last_transaction FROM ({S.CUSTOMER_ACTIVITY_SQL}) WHERE label = 'INACTIVE'", root)
    assert "ACTIVE written to" in capsys.readouterr().out
    assert main([f"{run_sheet.REPORTS}/customer_activity", "--root", root, "--out", str(tmp_path / "csv"), "--format", "csv", *params],
                spark=spark) == 0
    assert spark.read.option("header", True).option("sep", ";").csv(str(tmp_path / "csv" / "INACTIVE")).count() == got.count()
