"""Spreadsheet export written by the executors: one workbook per group value and shard.

No spreadsheet library is needed: each task streams a minimal Office Open XML workbook (one
sheet, inline strings) through ``zipfile``. The header is bold white on fill ``1F4E78`` with an
auto filter and a frozen top row; column widths come from :func:`column_widths` over all rows.

Rows are numbered within their group without gathering the group: the input is frozen, each
task's rows per group are counted, offsets per task come from those (small) counts, and each row's
place is its task offset plus its place within the task. A group is then split into shards of at
most ``SHEET_ROW_LIMIT`` rows, and each shard is streamed into its workbook by one task.
"""

from __future__ import annotations

import contextlib
import decimal
import hashlib
import io
import re
import uuid
import zipfile
from collections.abc import Iterator, Sequence
from typing import BinaryIO
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.operators.files import create
from cardinal.operators.relational import column_widths
from cardinal.session import freeze, publish, remove_own_output

# Rows a sheet can hold besides its header.
SHEET_ROW_LIMIT = 1_048_575
# Longest sheet name a workbook accepts.
SHEET_NAME_LIMIT = 31
HEADER_FILL = "1F4E78"

_INVALID_XML = re.compile("[\x00-\x08\x0b\x0c\x0e-\x1f]")

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '<Override PartName="/xl/worksheets/sheet1.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
    '<Override PartName="/xl/styles.xml" '
    'ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.styles+xml"/>'
    '</Types>'
)
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'officeDocument" Target="xl/workbook.xml"/></Relationships>'
)
_WORKBOOK_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'worksheet" Target="worksheets/sheet1.xml"/>'
    '<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/'
    'styles" Target="styles.xml"/></Relationships>'
)
_STYLES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>'
    f'<fill><patternFill patternType="solid"><fgColor rgb="FF{HEADER_FILL}"/><bgColor indexed="64"/></patternFill>'
    '</fill></fills>'
    '<borders count="1"><border><left/><right/><top/><bottom/><diagonal/></border></borders>'
    '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
    '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
    '<xf numFmtId="0" fontId="1" fillId="2" borderId="0" xfId="0" applyFont="1" applyFill="1"/></cellXfs>'
    '</styleSheet>'
)


def column_letter(i: int) -> str:
    """Spreadsheet column name of 0-based index ``i`` (A, B, ..., Z, AA, ...)."""
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _cell(ref: str, value, style: str = "") -> str:
    if value is None or (isinstance(value, float) and value != value):
        return ""
    if isinstance(value, bool):
        return f'<c r="{ref}"{style} t="b"><v>{int(value)}</v></c>'
    if isinstance(value, (int, float, decimal.Decimal)):
        return f'<c r="{ref}"{style}><v>{value}</v></c>'
    text = escape(_INVALID_XML.sub("", str(value)))
    return f'<c r="{ref}"{style} t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _column_cells(values: pd.Series, letter: str, rows: pd.Series, kind: str) -> pd.Series:
    """XML of one column's cells, built for the whole column at once; nulls give no cell."""
    present = values.notna()
    ref = '<c r="' + letter + rows + '"'
    if kind == "number":
        cells = ref + "><v>" + values.astype(str) + "</v></c>"
    elif kind == "bool":
        cells = ref + ' t="b"><v>' + values.map(lambda v: "1" if v else "0") + "</v></c>"
    else:
        text = (values.astype(str).str.replace(_INVALID_XML, "", regex=True)
                .str.replace("&", "&amp;", regex=False).str.replace("<", "&lt;", regex=False)
                .str.replace(">", "&gt;", regex=False))
        cells = ref + ' t="inlineStr"><is><t xml:space="preserve">' + text + "</t></is></c>"
    return cells.where(present, "")


def _last_cell(rows: int, columns: int) -> str:
    """The last cell of a sheet with a header and ``rows`` data rows."""
    return f"{column_letter(max(columns, 1) - 1)}{rows + 1}"


class WorkbookWriter:
    """A workbook of one sheet, written into its archive while rows arrive, so a full sheet takes little memory.

    ``kinds`` says per column whether values are written as ``number``, ``bool`` or ``text``.
    """

    def __init__(self, out: BinaryIO, sheet_name: str, columns: Sequence[str], widths: Sequence[int], kinds: Sequence[str]):
        self.sheet_name, self.columns, self.kinds, self.rows = sheet_name, list(columns), list(kinds), 0
        self.archive = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
        for name, text in (("[Content_Types].xml", _CONTENT_TYPES), ("_rels/.rels", _ROOT_RELS),
                           ("xl/_rels/workbook.xml.rels", _WORKBOOK_RELS), ("xl/styles.xml", _STYLES)):
            self.archive.writestr(name, text)
        self.sheet = self.archive.open("xl/worksheets/sheet1.xml", "w")
        cells = "".join(_cell(f"{column_letter(i)}1", c, ' s="1"') for i, c in enumerate(self.columns))
        sizes = "".join(f'<col min="{i}" max="{i}" width="{w}" customWidth="1"/>' for i, w in enumerate(widths, 1))
        self._write('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                    '<sheetViews><sheetView workbookViewId="0"><pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" '
                    f'state="frozen"/></sheetView></sheetViews><cols>{sizes}</cols><sheetData><row r="1">{cells}</row>')

    def _write(self, text: str) -> None:
        self.sheet.write(text.encode("utf-8"))

    def add(self, pdf: pd.DataFrame) -> None:
        """Append rows in their order."""
        if not len(pdf):
            return
        rows = pd.Series(range(self.rows + 2, self.rows + len(pdf) + 2), index=pdf.index).astype(str)
        line = '<row r="' + rows + '">'
        for i, c in enumerate(self.columns):
            line = line + _column_cells(pdf[c], column_letter(i), rows, self.kinds[i])
        self._write("".join((line + "</row>").tolist()))
        self.rows += len(pdf)

    def close(self) -> None:
        last = _last_cell(self.rows, len(self.columns))
        self._write(f'</sheetData><autoFilter ref="A1:{last}"/></worksheet>')
        self.sheet.close()
        self.archive.writestr("xl/workbook.xml", (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
            f'<sheet name="{escape(self.sheet_name)}" sheetId="1" r:id="rId1"/></sheets>'
            '<definedNames><definedName name="_xlnm._FilterDatabase" localSheetId="0" hidden="1">'
            f"'{escape(self.sheet_name)}'!$A$1:{re.sub('([A-Z]+)([0-9]+)', r'$\1$\2', last)}</definedName></definedNames></workbook>"))
        self.archive.close()


def cell_kinds(schema: T.StructType) -> list[str]:
    """How each column of a Spark schema is written: numbers, booleans or text."""
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            out.append("bool")
        elif isinstance(f.dataType, T.NumericType):
            out.append("number")
        else:
            out.append("text")
    return out


def with_group_positions(df: DataFrame, by: Sequence[str], position: str = "_pos") -> DataFrame:
    """Add each row's 0-based place within its group (``by``, nulls grouped together), without
    sending a group to one task. ``df`` must be frozen, since its rows are read twice."""
    frozen = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    keys = [F.col(k) for k in by]
    counts = frozen.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        *[F.col(k).alias(f"_o_{k}") for k in by], F.col("_pid").alias("_o_pid"), "_off")
    local = frozen.withColumn("_i", F.row_number().over(Window.partitionBy(*keys, "_pid").orderBy("_mid")) - 1)
    cond = [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in by] + [F.col("_pid") == F.col("_o_pid")]
    joined = local.join(offsets, cond, "inner")
    return joined.withColumn(position, F.col("_off") + F.col("_i")).drop(
        "_pid", "_mid", "_i", "_off", "_o_pid", *[f"_o_{k}" for k in by])


def folder_name(value: str) -> str:
    """A name safe for file systems that no other value shares: changed values carry a digest."""
    clean = re.sub(r"[^\w.-]", "_", value)
    if clean == value and value != "__null__":
        return clean
    return f"{clean}-{hashlib.sha256(value.encode()).hexdigest()[:16]}"


def export_workbooks(df: DataFrame, folder: str, by: str, sheet: str = "Resultado",
                     limit: int = SHEET_ROW_LIMIT) -> DataFrame:
    """Write ``df`` as workbooks under ``folder``: one per value of ``by`` and shard of at most
    ``limit`` rows. Returns one row per workbook: group value, shard, sheet name, rows, path.

    Workbooks are written to a staging folder of this run and moved into ``folder`` only after
    every task succeeded, so a failed job publishes nothing.
    """
    spark, kept = df.sparkSession, freeze(df)
    sheet_name, cols, kinds = sheet[:SHEET_NAME_LIMIT], df.columns, cell_kinds(df.schema)
    widths = [r.width for r in column_widths(kept).orderBy("position").collect()]
    placed = with_group_positions(kept, [by]).withColumn("_shard", F.floor(F.col("_pos") / limit).cast("int"))
    target = folder.rstrip("/")
    root = f"{target}/_staging-{uuid.uuid4().hex}"

    def write_books(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Write the task's workbooks one after another; their rows arrive together and in order."""
        with contextlib.ExitStack() as file:
            book, info = None, {}
            for pdf in batches:
                for (value, shard), rows in pdf.groupby([by, "_shard"], dropna=False, sort=False):
                    tag = "__null__" if pd.isna(value) else folder_name(str(value))
                    path = f"{root}/{by}={tag}/shard={shard:05d}.xlsx"
                    if path != info.get("path"):
                        if book:
                            book.close()
                            file.pop_all().close()
                            yield pd.DataFrame([{**info, "row_count": book.rows}])
                        book = WorkbookWriter(file.enter_context(create(path)), sheet_name, cols, widths, kinds)
                        info = {by: rows[by].iloc[0], "shard": shard, "sheet_name": sheet_name, "path": path}
                    book.add(rows)
            if book:
                book.close()
                yield pd.DataFrame([{**info, "row_count": book.rows}])

    schema = T.StructType([T.StructField(by, df.schema[by].dataType), T.StructField("shard", T.IntegerType()),
                           T.StructField("sheet_name", T.StringType()), T.StructField("row_count", T.LongType()),
                           T.StructField("path", T.StringType())])
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        written = freeze(placed.repartition(tasks, by, "_shard").sortWithinPartitions(by, "_shard", "_pos")
                         .mapInPandas(write_books, schema))
    except Exception:
        remove_own_output(spark, root)
        raise
    publish(spark, root, target, prefix=f"{by}=")
    return written.withColumn("path", F.replace(F.col("path"), F.lit(root), F.lit(target)))


def read_workbook(data: bytes) -> tuple[list[str], list[list[str]], dict]:
    """Header, rows (as text) and layout facts of a workbook written by :class:`WorkbookWriter`."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        sheet = z.read("xl/worksheets/sheet1.xml").decode()
        book = z.read("xl/workbook.xml").decode()
        styles = z.read("xl/styles.xml").decode()
    rows = []
    for row in re.findall(r"<row r=\"\d+\">(.*?)</row>", sheet):
        cells = re.findall(r'<c r="([A-Z]+)\d+"[^>]*>(?:<is><t[^>]*>(.*?)</t></is>|<v>(.*?)</v>)</c>', row)
        rows.append({c: (t if t else v) for c, t, v in cells})
    header_row = rows[0] if rows else {}
    header = [header_row[k] for k in sorted(header_row, key=lambda s: (len(s), s))]
    facts = {
        "sheet_name": re.search(r'<sheet name="([^"]*)"', book).group(1),
        "frozen": 'state="frozen"' in sheet,
        "auto_filter": "<autoFilter" in sheet,
        "header_fill": HEADER_FILL in styles and "<b/>" in styles,
        "widths": [float(w) for w in re.findall(r'width="([\d.]+)"', sheet)],
    }
    return header, rows[1:], facts
