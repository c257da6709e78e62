"""Writers: result tables, appends by column name, run records.

Everything is written by the executors; only counts (collected through an ``Observation``
during the write itself, so no second pass) reach the driver.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import json
import uuid
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardinal.session import path_exists, publish, shared_dir, write_text

# Keys never stored in run records or manifests: export passwords and similar secrets.
SECRET_KEYS = ("password", "passphrase", "secret", "pwd", "token")


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = (),
                fmt: str = "parquet") -> int:
    """Write ``df`` and return the rows written, counted during the write."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get.get("rows", 0) or 0)


def replace_partitions(df: DataFrame, path: str, keys: Sequence[str], covered: Sequence[str]) -> int:
    """Write ``df`` under ``path``, partitioned by ``keys``, in place of all earlier partition folders whose
    names begin with one of ``covered``, also of those that get no rows now. Returns the rows written.

    The new version is complete before it takes the place of the old one, so a job that stops midway
    leaves the old rows, and its rerun stores nothing twice. Rows are spread by ``keys`` first, so the
    number of files follows the data and not tasks times partitions.
    """
    staging = f"{path}/_staging-{uuid.uuid4().hex}"
    rows = write_table(df.hint("rebalance", *(F.col(k) for k in keys)), staging, partition_by=keys)
    publish(df.sparkSession, staging, path, tuple(covered))
    return rows


def align_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Columns of ``schema`` in order, taken by name; unlisted columns become typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def append_table(df: DataFrame, target: str, schema: T.StructType, fmt: str = "parquet",
                 partition_by: Sequence[str] = ()) -> int:
    """Append rows to a durable table by column name."""
    return write_table(align_to(df, schema), target, mode="append", partition_by=partition_by, fmt=fmt)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Rows of a table folder, or no rows if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def scrub(values: Mapping[str, object] | None) -> dict[str, object]:
    """Drop secret keys (at any depth) before a dictionary is stored."""
    out: dict[str, object] = {}
    for key, value in (values or {}).items():
        if any(s in str(key).lower() for s in SECRET_KEYS):
            continue
        out[key] = scrub(value) if isinstance(value, Mapping) else value
    return out


def run_log_path(spark: SparkSession) -> str:
    """The durable run-log table: ``spark.cardinal.runLog`` or ``<shared>/cardinal/run_log``."""
    return spark.conf.get("spark.cardinal.runLog", None) or f"{shared_dir(spark)}/cardinal/run_log"


def append_run_record(spark: SparkSession, process_id: str, process_name: str, started_at: dt.datetime,
                      finished_at: dt.datetime, row_count: int, status: str, error_message: str | None,
                      parameters: Mapping[str, object] | None, export_options: Mapping[str, object] | None = None,
                      path: str | None = None) -> str:
    """Append one run record (status per run, duration from the timestamps, no secrets).

    The record is one JSON line in its own file under the run-log folder, written through the
    Hadoop file system (no Spark job for a single line); read the folder with
    :func:`cardinal.plans.runs.read_run_log_json`. Returns the file written.
    """
    record = {
        "process_id": process_id, "process_name": process_name,
        "started_at": started_at.isoformat(), "finished_at": finished_at.isoformat(),
        "duration_seconds": (finished_at - started_at).total_seconds(),
        "row_count": int(row_count), "status": status, "error_message": error_message,
        "parameters_used": {k: None if v is None else str(v) for k, v in scrub(parameters).items()},
        "export_options": None if export_options is None else scrub(export_options),
    }
    line = json.dumps(record, ensure_ascii=False, default=str) + "\n"
    target = f"{path or run_log_path(spark)}/run-{started_at:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
    write_text(spark, target, line)
    return target


class RunRecorder:
    """Collects the outcome of one run; see :func:`recorded_run`."""

    def __init__(self):
        self.row_count = 0


@contextlib.contextmanager
def recorded_run(spark: SparkSession, process_id: str, process_name: str,
                 parameters: Mapping[str, object] | None, export_options: Mapping[str, object] | None = None,
                 path: str | None = None) -> Iterator[RunRecorder]:
    """Run a block and append its run record: ``success`` with the row count, or ``error``."""
    rec = RunRecorder()
    started = dt.datetime.now()
    try:
        yield rec
    except Exception as exc:
        append_run_record(spark, process_id, process_name, started, dt.datetime.now(), 0, "error",
                          f"{type(exc).__name__}: {exc}", parameters, export_options, path)
        raise
    append_run_record(spark, process_id, process_name, started, dt.datetime.now(), rec.row_count,
                      "success", None, parameters, export_options, path)
