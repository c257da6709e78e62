"""Delivery of result lists: routing, file names, multi-destination export with a manifest,
and the delivery ledger.

Routing and naming are joins of the result labels with small settings tables (one row per label
at most), so they stay in the plan; secrets such as account passwords are never columns.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.functions.columns import export_name, remote_folder
from cardinal.operators.export import CSV_OPTIONS, export_csv, place_files, read_csv_lines
from cardinal.operators.files import write_bytes
from cardinal.operators.relational import update_from
from cardinal.operators.workbook import export_workbooks, folder_name, read_workbook
from cardinal.session import freeze, list_files, list_subdirs, path_exists, remove_own_output, write_text

# Rows in one file of a delivered list.
FILE_ROWS = 1_000_000

log = logging.getLogger(__name__)

ROUTE_FIELDS = {"format": T.StringType(), "account_id": T.IntegerType(), "folder": T.StringType(),
                "send": T.BooleanType()}


def _settings(spark: SparkSession, rows: Mapping[str, Mapping[str, object]], prefix: str) -> DataFrame:
    schema = T.StructType([T.StructField("label", T.StringType())] +
                          [T.StructField(f"{prefix}{k}", t) for k, t in ROUTE_FIELDS.items()])
    data = [(label, *[vals.get(k) for k in ROUTE_FIELDS]) for label, vals in rows.items()]
    return spark.createDataFrame(data, schema)


def route_rows(labels: DataFrame, defaults: Mapping[str, object], table_settings: Mapping[str, Mapping[str, object]],
               run_overrides: Mapping[str, Mapping[str, object]]) -> DataFrame:
    """Destination of each labelled result: a run override beats a table setting, which beats the
    process default. Folders are normalised (``/a/b/``; ``/`` for null or one character)."""
    spark = labels.sparkSession
    tables = _settings(spark, table_settings, "t_")
    overrides = _settings(spark, run_overrides, "o_")
    j = labels.join(tables, "label", "left").join(overrides, "label", "left")
    picked = {
        k: F.coalesce(F.col(f"o_{k}"), F.col(f"t_{k}"), F.lit(defaults.get(k)).cast(t)).alias(k)
        for k, t in ROUTE_FIELDS.items()
    }
    return j.select("label", *[c for c in labels.columns if c != "label"], picked["format"], picked["account_id"],
                    remote_folder(picked["folder"]).alias("folder"), picked["send"])


def file_names(labels: DataFrame, template: str, params: Mapping[str, str], overrides: Mapping[str, str],
               default: str | None = None) -> DataFrame:
    """File name per label: the override, else the template with ``{label}`` and parameter
    placeholders filled (unknown ones kept), else ``default``; reserved characters become ``_``."""
    spark = labels.sparkSession
    over = spark.createDataFrame(list(overrides.items()), "label string, _override string")
    j = labels.join(over, "label", "left")
    values = {"label": F.col("label"), **params}
    return j.select("label", export_name("_override", F.lit(template), values,
                                         F.lit(default) if default else F.col("label")).alias("file_name"))


def count_rows(spark: SparkSession, folder: str, name: str, fmt: str) -> int:
    """Rows in the files of a delivered list, whether it is one file or numbered ones."""
    stem, ending = name.rsplit(".", 1)
    files = [f"{folder.rstrip('/')}/" + re.sub(r"([{}\[\]*?\\])", r"\\\1", f) for f in list_files(spark, folder)  # no patterns
             if re.fullmatch(rf"{re.escape(stem)}(-\d{{5}})?\.{re.escape(ending)}", f)]
    if fmt == "excel":
        return sum(_count_workbook_rows(spark, f) for f in files)
    return spark.read.options(**CSV_OPTIONS).option("multiLine", True).schema("first string").csv(files).count() if files else 0


def _count_workbook_rows(spark: SparkSession, folder: str) -> int:
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option(
        "recursiveFileLookup", "true").load(folder).select("content")

    def count(it):
        for pdf in it:
            yield pd.DataFrame({"n": [sum(len(read_workbook(b)[1]) for b in pdf["content"])]})

    return int(files.mapInPandas(count, "n long").agg(F.sum("n")).first()[0] or 0)


def export_results(results: DataFrame, destinations: Sequence[tuple[str, str]], folder: str,
                   columns: Mapping[str, Sequence[str]] | None = None, marker: bool = False) -> DataFrame:
    """Write each non-empty labelled result to each of its destinations ``(label, format)``.

    ``format`` is ``csv`` or ``excel``; ``columns`` gives a label's own columns. Results that share
    a format and columns are written in one pass, partitioned by label; if that fails, each is written on
    its own. Each destination is read back and counted; a failure is logged, marks it ``failed`` and the
    others go on. ``marker`` puts an empty ``_READY.xml`` beside the files of each success. Returns the manifest
    ``label, format, row_count, path, status``. Empty results get no file and no manifest row.
    """
    spark = results.sparkSession
    frozen = freeze(results)
    counts = {r.label: r.n for r in frozen.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}

    def cols_of(label: str) -> list[str]:
        return list((columns or {}).get(label) or [c for c in results.columns if c != "label"])

    def write(fmt: str, cols: tuple[str, ...], group: list[str], target: str) -> dict[str, int]:
        part = frozen.where(F.col("label").isin(*group)).select("label", *cols)
        if fmt == "csv":
            export_csv(part, target, bom=False, partition_by=["label"])
            return {r.label: r.n for r in read_csv_lines(spark, target, cols, with_label=True)
                    .groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
        if fmt == "excel":
            export_workbooks(part, target, by="label").agg(F.sum("row_count")).first()
            return {lab: _count_workbook_rows(spark, f"{target}/label={lab}") for lab in group}
        raise ValueError(f"unknown format {fmt!r}")

    groups: dict[tuple[str, tuple[str, ...]], list[str]] = {}
    for label, fmt in destinations:
        if counts.get(label):
            groups.setdefault((fmt, tuple(cols_of(label))), []).append(label)
    pending = [(fmt, cols, group) for (fmt, cols), group in groups.items()]
    manifest = []
    for i, (fmt, cols, group) in enumerate(pending):  # grows while it runs
        target = f"{folder.rstrip('/')}/{fmt}/part{i}"
        try:
            back = write(fmt, cols, group, target)
        except Exception as error:
            if len(group) > 1:
                pending.extend((fmt, cols, [label]) for label in group)
                continue
            log.error("%s to %s failed: %s", group[0], target, error)
            back = {}
        for label in group:
            path, ok = f"{target}/label={label}", back.get(label) == counts[label]
            if marker and ok:
                write_bytes(f"{path}/_READY.xml", b"")
            manifest.append((label, fmt, counts[label], path, "ok" if ok else "failed"))
    return spark.createDataFrame(manifest, "label string, format string, row_count bigint, path string, status string")


def deliver_list(rows: DataFrame, route: Row, root: str) -> int:
    """Write one list to the folder and file name of its route, in its format; returns the rows written.

    The list is one file, or numbered files if it is longer than ``FILE_ROWS``. It is complete before it takes the
    place of earlier files of that name, whole or broken off.
    """
    spark, target = rows.sparkSession, f"{root.rstrip('/')}{route.folder}"
    staged = f"{target}_staging-{uuid.uuid4().hex}"
    if route.format == "excel":
        named = rows.withColumn("list", F.lit(route.label))
        written = export_workbooks(named, staged, by="list").agg(F.sum("row_count")).first()[0]
        files = f"{staged}/{list_subdirs(spark, staged)[0]}"
    else:
        written, files = export_csv(rows.repartition(-(-route.row_count // FILE_ROWS)), staged, bom=False), staged
    place_files(spark, files, target, route.file_name)
    remove_own_output(spark, staged)
    return int(written)


def deliver_lists(lists: DataFrame, routes: DataFrame, root: str, columns: Mapping[str, Sequence[str]], campaign_name: str,
                  run: str) -> DataFrame:
    """Deliver each list of ``lists(label, ...)`` that the campaign has not delivered yet.

    ``routes`` has one row for each label: ``label, file_name, folder, format, account_id, row_count, send``.
    Lists without rows or with ``send`` false are left out; a failure is logged and stops no other list. Once a list
    is at its destination, a record of it is written to ``root/_delivered/<campaign>``. A list with a record is
    finished, so a run after a stop leaves it alone and does the others. Returns the records, earlier ones included.
    """
    spark, done = lists.sparkSession, f"{root.rstrip('/')}/_delivered/{folder_name(campaign_name)}"
    for route in routes.where(F.col("send") & (F.col("row_count") > 0)).orderBy("label").collect():
        record = f"{done}/{folder_name(route.label)}.json"
        if path_exists(spark, record):
            continue
        try:
            rows = deliver_list(lists.where(F.col("label") == route.label).select(*columns[route.label]), route, root)
            write_text(spark, record, json.dumps({
                "label": route.label, "file_name": route.file_name, "folder": route.folder, "format": route.format,
                "account_id": route.account_id, "row_count": rows, "run": run}, ensure_ascii=False))
        except Exception as error:
            log.error("%s to %s%s failed: %s", route.label, route.folder, route.file_name, error)
    if not path_exists(spark, done):
        return spark.createDataFrame([], DELIVERED_SCHEMA)
    return spark.read.schema(DELIVERED_SCHEMA).json(done)


DELIVERED_SCHEMA = ("label string, file_name string, folder string, format string, account_id int, row_count bigint, run string")
LEDGER_SCHEMA = ("campaign_name string, label string, file_name string, folder string, format string, "
                 "account_id int, row_count bigint, sent int")


def mark_delivered(ledger: DataFrame, delivered: DataFrame, campaign_name: str) -> DataFrame:
    """The ledger with a row for each delivered list, and all rows of these lists in this campaign as sent.

    Rows of other lists and campaigns stay as they are.
    """
    new = delivered.drop("run").withColumns({"campaign_name": F.lit(campaign_name), "sent": F.lit(1)}).select(*ledger.columns)
    keys = [(F.col("label"), "label"), (F.col("campaign_name"), "campaign_name")]
    return update_from(ledger, new, keys, {"sent": "sent"}, [F.col("sent")]) \
        .select(*ledger.columns).unionByName(new)
