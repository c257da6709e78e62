import glob
import os

import pytest
from pyspark.sql import functions as F

from cardinal.functions.columns import remote_folder
from cardinal.operators.protect import export_encrypted
from cardinal.operators.workbook import read_workbook


def test_export_encrypted_failure_publishes_nothing(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], "x string, n int")
    out = str(tmp_path / "bad")
    with pytest.raises(Exception):
        export_encrypted(df, out, "bad", recipient="no-such-key@example.invalid")
    left = [f for f in glob.glob(f"{out}/**", recursive=True) if os.path.isfile(f)]
    assert left == []


def test_workbook_shards_split_groups(spark, tmp_path):
    from cardinal.operators.workbook import export_workbooks

    df = spark.range(0, 2500).select((F.col("id") % 2).cast("string").alias("g"), "id").repartition(7)
    info = export_workbooks(df, str(tmp_path / "shards"), by="g", limit=400).collect()
    per_group = {}
    for r in info:
        assert r.row_count <= 400
        per_group[r.g] = per_group.get(r.g, 0) + r.row_count
    assert per_group == {"0": 1250, "1": 1250}
    assert sorted(r.shard for r in info if r.g == "0") == list(range(4))


def test_remote_folder_rules(spark):
    df = spark.createDataFrame([(None,), ("a",), ("up\\load",), ("/x/y/",)], "f string")
    assert [r.n for r in df.select(remote_folder("f").alias("n")).collect()] == ["/", "/", "/up/load/", "/x/y/"]


def test_failed_lists_leave_the_others_alone(spark, tmp_path):
    from cardinal.operators import delivery as D

    lists = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "z")], "label string, v string")
    # No column w exists, so list B cannot be written.
    manifest = D.export_results(lists, [("A", "csv"), ("B", "csv"), ("C", "csv")], str(tmp_path / "e"),
                                {"A": ["v"], "B": ["w"]}, marker=True).collect()
    assert sorted((r.label, r.status) for r in manifest) == [("A", "ok"), ("B", "failed")]
    assert [os.path.exists(f"{r.path}/_READY.xml") for r in manifest] == [r.status == "ok" for r in manifest]

    routes = spark.createDataFrame(
        [("A", "a.csv", "/up/", "csv", 1, 1, True), ("B", "b.csv", "/", "csv", 1, 2, True), ("C", "c", "/", "csv", 1, 0, True),
         ("D", "d", "/", "csv", 1, 5, False)],
        "label string, file_name string, folder string, format string, account_id int, row_count long, send boolean")
    delivered = D.deliver_lists(lists, routes, str(tmp_path / "d"), {"A": ["v"], "B": ["w"]}, "now", "first run")
    assert [(r.label, r.row_count) for r in delivered.collect()] == [("A", 1)]
    assert (tmp_path / "d" / "up" / "a.csv").read_text() == "v\nx\n"
    ledger = spark.createDataFrame([("now", "A", 0), ("now", "B", 0), ("then", "A", 0), (None, "A", None)],
                                   "campaign_name string, label string, sent int")
    assert sorted(map(str, map(tuple, D.mark_delivered(ledger, delivered, "now").collect()))) == sorted(map(str, [
        ("now", "A", 1), ("now", "A", 1), ("now", "B", 0), ("then", "A", 0), (None, "A", None)]))


def test_workbook_cells_round_trip(spark):
    import decimal
    import io

    import pandas as pd

    from cardinal.operators.workbook import WorkbookWriter

    # Made-up cells, including markup characters, a control character, nulls and a decimal.
    pdf = pd.DataFrame({"t": ["a<b & c>", None, "x\x01y"], "n": [1.5, None, 3.0],
                        "d": [decimal.Decimal("20.00"), None, decimal.Decimal("1.05")], "b": [True, False, None]})
    out = io.BytesIO()
    book = WorkbookWriter(out, "Sheet", pdf.columns, [10, 10, 10, 10], ["text", "number", "number", "bool"])
    for part in (pdf[:2], pdf[:0], pdf[2:]):
        book.add(part)
    book.close()
    header, rows, facts = read_workbook(out.getvalue())
    assert header == ["t", "n", "d", "b"]
    assert rows[0] == {"A": "a&lt;b &amp; c&gt;", "B": "1.5", "C": "20.00", "D": "1"}
    assert rows[1] == {"D": "0"}
    assert rows[2] == {"A": "xy", "B": "3.0", "C": "1.05"}


def test_second_export_replaces_the_first(spark):
    from cardinal.operators.protect import export_encrypted, read_encrypted_lines
    from cardinal.operators.workbook import export_workbooks
    from cardinal.session import list_files, list_subdirs, new_run_dir

    root = new_run_dir(spark, "exports").removeprefix("file:")
    names = spark.createDataFrame([("A B", 1), ("A/B", 2), ("A_B", 3)], "g string, v int")
    assert export_workbooks(names, f"{root}/books", "g").select("path").distinct().count() == 3
    assert len([d for d in list_subdirs(spark, f"{root}/books") if d.startswith("g=")]) == 3
    export_workbooks(names.where("v = 3"), f"{root}/books", "g")
    assert [d for d in list_subdirs(spark, f"{root}/books") if d.startswith("g=")] == ["g=A_B"]
    assert list_files(spark, f"{root}/books/g=A_B") == ["shard=00000.xlsx"]
    for value in (1, 2):
        export_encrypted(names.where(f"v = {value}"), f"{root}/sealed", "x", passphrase="made up")
    assert [r.line for r in read_encrypted_lines(spark, f"{root}/sealed", "made up").collect()] == ["A/B;2"]


# Made-up records with everything that a delimited file must quote or keep.
AWKWARD = [("#first", "a;b", 1), ('say "no"', "line\nbreak", 2), ("cr\rlf\r\n", " spaces ", 3), ("", None, 4), (None, '"', None),
           ("\\", "'", 5), ("ñ ✓", "\n", 6)]


def _awkward_lines():
    def field(v):
        text = "" if v is None else str(v)
        return '"' + text.replace('"', '""') + '"' if any(c in text for c in ';"\r\n') else text
    return sorted(";".join(map(field, row)) for row in AWKWARD)


def test_encryption_streams(tmp_path):
    """A text far larger than the pipe is sealed and opened while it is produced."""
    import resource

    from cardinal.operators.protect import decrypt, encrypt

    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    with open(tmp_path / "big", "wb") as out:
        encrypt((os.urandom(1 << 20) for _ in range(300)), out, passphrase="made up")
    with open(tmp_path / "big", "rb") as file:
        assert sum(map(len, decrypt(file, "made up"))) == 300 << 20
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 60 << 10


def test_delivery_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    from cardinal.operators import delivery as D

    monkeypatch.setattr(D, "FILE_ROWS", 2)
    lists = spark.createDataFrame([(label, f"{label}{i % 4}") for label in "ABC" for i in range(5)], "label string, v string")
    routes = spark.createDataFrame([(label, f"{label}.{end}", "/up/", fmt, 1, 5, True) for label, end, fmt in
                                    [("A", "csv", "csv"), ("B", "csv", "csv"), ("C", "xlsx", "excel")]],
                                   "label string, file_name string, folder string, format string, account_id int, row_count long, send boolean")
    root, columns = str(tmp_path / "d"), dict.fromkeys("ABC", ["v"])
    D.deliver_lists(lists, routes.where("label = 'A'"), root, columns, "now", "1")
    finished = {f.name: f.stat().st_mtime_ns for f in (tmp_path / "d" / "up").glob("A*")}
    assert sorted(finished) == ["A-00001.csv", "A-00002.csv", "A-00003.csv"]
    (tmp_path / "d" / "up" / "B.csv").write_text("v\nB0\n")  # broken off
    (tmp_path / "d" / "up" / "B-2.csv").write_text("another list")
    for run in "23":
        records = D.deliver_lists(lists, routes, root, columns, "now", run).collect()
        assert {(r.label, r.run, r.row_count) for r in records} == {("A", "1", 5), ("B", "2", 5), ("C", "2", 5)}
    assert {f.name: f.stat().st_mtime_ns for f in (tmp_path / "d" / "up").glob("A*")} == finished
    assert [D.count_rows(spark, f"{root}/up/", f"{label}.{end}", fmt) for label, end, fmt in
            [("A", "csv", "csv"), ("B", "csv", "csv"), ("C", "xlsx", "excel")]] == [5, 5, 5]
    assert not (tmp_path / "d" / "up" / "B.csv").exists() and (tmp_path / "d" / "up" / "B-2.csv").read_text() == "another list"


def test_a_full_sheet_takes_little_memory(tmp_path):
    import resource

    import pandas as pd

    from cardinal.operators.workbook import SHEET_ROW_LIMIT, WorkbookWriter

    part = pd.DataFrame({c: range(10_000) for c in "abcdefghi"})
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    with open(tmp_path / "full.xlsx", "wb") as out:
        book = WorkbookWriter(out, "Sheet", part.columns, [9] * 9, ["number"] * 9)
        while book.rows + len(part) <= SHEET_ROW_LIMIT // 4:
            book.add(part)
        book.close()
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 200 << 10
