"""Reports that users write themselves: a script of several SQL statements and its named outputs.

A report is a folder with ``script.sql`` and ``report.json``, so a new one needs no program change:

* ``process_id`` and ``name`` for the run log
* ``outputs``: label of each output and the view or table that the script makes for it
* ``defaults``: parameter values for runs that do not give them (optional)
* ``keep``: views to compute once, because several others read them (optional)

Statements are Spark SQL, end with ``;`` and run in order. They read the source tables by name, and what
earlier statements made. ``:NAME`` stands for a parameter wherever a literal may stand; its value is bound by
Spark and never becomes part of the text; ``yyyy-MM-dd`` is bound as the day key ``yyyyMMdd``. ``:today``,
``:today_iso`` and ``:now`` are the time of the run.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cardinal.operators.files import read_bytes
from cardinal.operators.relational import union_tagged
from cardinal.operators.sinks import recorded_run, write_table
from cardinal.plans import run_sheet
from cardinal.session import materialize, new_run_dir, remove_own_output
from cardinal.sources.params import bind_value, check_parameters, resolve_builtins
from cardinal.sources.tables import SCHEMAS, Tables

# Quoted text, quoted names and comments, in which nothing is a parameter; or a parameter.
_PIECES = re.compile(r"""'(?:[^'\\]|\\.|'')*'|"(?:[^"\\]|\\.|"")*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)|(?<![:\w]):(?P<name>[A-Za-z_]\w*)""",
                     re.DOTALL)


@dataclass(frozen=True)
class Script:
    process_id: str
    name: str
    sql: str
    outputs: Mapping[str, str]
    defaults: Mapping[str, object] = field(default_factory=dict)
    keep: tuple[str, ...] = ()

    @property
    def parameters(self) -> list[str]:
        """The names that the script uses, sorted."""
        return sorted({m["name"] for m in _PIECES.finditer(self.sql) if m["name"]})


def load_script(folder: str) -> Script:
    """The report in ``folder``, on any file system."""
    report = json.loads(read_bytes(f"{folder}/report.json"))
    return Script(report["process_id"], report["name"], read_bytes(f"{folder}/script.sql").decode("utf-8"),
                  report["outputs"], report.get("defaults", {}), tuple(report.get("keep", ())))


def _own_session(spark: SparkSession) -> SparkSession:
    """A session with the caller's settings but its own views, so runs do not see each other's."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def run_script(spark: SparkSession, root: str, script: Script, params: Mapping[str, object] | None,
               out_dir: str) -> dict[str, DataFrame]:
    """Run ``script`` over the source tables under ``root`` and write each non-empty output to ``out_dir/<label>``; returns all outputs by label.

    Parameters that the script uses but that are absent or null, in ``params`` and in its defaults, are reported in one
    error before anything is read. Every run, failed ones included, leaves a run record.
    """
    given = {**script.defaults, **{name: value for name, value in (params or {}).items() if value is not None}}
    values = resolve_builtins(given, dt.datetime.now())
    with recorded_run(spark, script.process_id, script.name, given) as record:
        check_parameters(values, script.parameters)
        session = _own_session(spark)
        used = [name for name in SCHEMAS if re.search(rf"\b{name}\b", script.sql, re.IGNORECASE)]
        for name, table in Tables(session, root).only(used).items():
            table.createTempView(name)
        code = _PIECES.sub(lambda m: "" if m["comment"] else m[0], script.sql).rstrip()
        session.sql(f"BEGIN\n{code.removesuffix(';')};\nEND", args={n: bind_value(values[n]) for n in script.parameters})
        for name in script.keep:
            materialize(session.table(name), "script").createOrReplaceTempView(name)
        outputs = {}
        for label, name in script.outputs.items():
            rows, path = session.table(name), f"{out_dir}/{label}"
            count = write_table(rows, path, mode="errorifexists")
            record.row_count += count
            if count:
                outputs[label] = spark.read.schema(rows.schema).parquet(path)
            else:
                remove_own_output(spark, path)
                outputs[label] = spark.createDataFrame([], rows.schema)
    return outputs


def run_customer_activity(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Active and inactive customers of the month, from the report of that name."""
    out = out_dir or new_run_dir(spark, "customer_activity")
    outputs = run_script(spark, root, load_script(f"{run_sheet.REPORTS}/customer_activity"),
                         run_sheet.CUSTOMER_ACTIVITY, out)
    return union_tagged(outputs)


# ----------------------------------------------------------------------------------------------
# The same result in plain SQL (DuckDB dialect); the tests compare the report with it.

CUSTOMER_ACTIVITY_SQL = """
SELECT CASE WHEN date_diff('day', CAST(max(posted_at) AS DATE), DATE '2025-04-15') > 30 THEN 'INACTIVE' ELSE 'ACTIVE' END AS label,
       customer_id, max(posted_at) AS last_transaction
FROM card_movements WHERE month_key = 202503 GROUP BY customer_id
"""
