import json

import pytest

from cardinal.plans import runs as RN
from tests.conftest import assert_same_rows

CASES = [
    (RN.run_run_parameters, RN.RUN_PARAMETERS_SQL),
    (RN.run_recent_runs, RN.RECENT_RUNS_SQL),
    (RN.run_run_tally, RN.RUN_TALLY_SQL),
    (RN.run_latest_state, RN.LATEST_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), sql, root)


def test_run_history_ingest(spark, root, tmp_path):
    df = RN.run_run_history_ingest(spark, root, out_dir=str(tmp_path / "rh"))
    assert_same_rows(df, RN.RUN_HISTORY_SQL, root)


def test_workflow_step_params(spark, root):
    rows = {r.step: (r.process_id, dict(r.parameters)) for r in RN.run_workflow_step_params(spark, root).collect()}
    latest = {r.process_id: dict(r.parameters or {}) for r in RN.run_latest_state(spark, root).collect()}
    assert rows[1] == ("GOV/distribution_extracts", latest.get("GOV/distribution_extracts", {}))
    assert rows[2] == ("CRM/campaign_results", {**latest.get("CRM/campaign_results", {}), "PROVIDER": "VOXANDINA"})
    assert rows[3] == ("MODELS/risk", latest.get("MODELS/risk", {}))


def test_json_lines_reader_handles_absent_folder(spark, tmp_path):
    assert RN.read_run_log_json(spark, str(tmp_path / "none")).count() == 0


def test_workflow_step_params_matches_sql(spark, root):
    assert_same_rows(RN.run_workflow_step_params(spark, root), RN.WORKFLOW_STEP_PARAMS_SQL, root)


def test_history_of_record_files(spark, tmp_path):
    # Made-up run records of several jobs: current, older without options, repeated, and one cut short.
    new = ('{"process_id": "p", "process_name": "Ñandú", "started_at": "2025-03-03T10:00:00.000001", "finished_at": "2025-03-03T10:00:09", '
           '"duration_seconds": 0.1, "row_count": 7, "status": "success", "error_message": null, '
           '"parameters_used": {"MONTH": "202503", "EMPTY": ""}, "export_options": {"csv": true, "gpg": {"on": false, "to": "x"}, "none": null}}')
    old = '{"process_id": "q", "started_at": "2025-03-03T10:00:00", "duration_seconds": 2, "parameters_used": null}'
    (tmp_path / "a.json").write_text(f"{new}\n{old}\n{new}\n", encoding="utf-8")
    (tmp_path / "b.json").write_text(old[:40], encoding="utf-8")
    (tmp_path / "c.json").write_text("")
    got = RN.run_history_files(spark, str(tmp_path))
    assert got.schema.simpleString() == RN.RUN_HISTORY_SCHEMA.simpleString()
    rows = sorted(got.collect(), key=lambda r: (r.process_id or "", r.status or ""))
    assert [r.process_id for r in rows] == [None, "p", "p", "q"]
    assert (rows[0].status, rows[0].error_message) == ("unreadable", old[:40])
    first, older = rows[1], rows[3]
    assert (first.process_name, first.started_at.microsecond, first.duration_seconds, first.row_count) == ("Ñandú", 1, 0.1, 7)
    assert first.parameters == {"MONTH": "202503", "EMPTY": ""}
    assert {**first.export_options, "gpg": json.loads(first.export_options["gpg"])} == {
        "csv": "true", "gpg": {"on": False, "to": "x"}, "none": None}
    assert older.parameters is None and older.export_options is None and older.duration_seconds == 2
    (tmp_path / "empty").mkdir()
    assert RN.run_history_files(spark, str(tmp_path / "empty")).count() == 0
