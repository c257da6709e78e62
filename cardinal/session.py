"""Session settings and the shared folder jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock arithmetic, adaptive execution with skew
# handling, and Arrow for the few pandas steps (workbooks, encryption).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Let adaptive execution size post-shuffle partitions; start from many and coalesce.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Streaming state (every seen movement id, best outcome per key) lives in RocksDB, off the heap,
    # and only its changes are written at each checkpoint.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Remove checkpoint files of frozen frames once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "cardinal", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder); if neither is set, a
    folder of the warehouse, which executors share as well. Never a machine-local temporary folder:
    on a cluster that would differ per executor.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/cardinal/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared folder if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def freeze(df):
    """Cut lineage with a reliable checkpoint so later actions see the same rows."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df, job: str):
    """Write ``df`` to a fresh folder of the shared folder and read it back.

    Cuts lineage like a checkpoint, but keeps columns and sizes known to the optimiser, so later
    steps read only the columns they need and join sides of a small measured size are broadcast.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_output(spark: SparkSession, path: str) -> None:
    """Delete a folder this run wrote itself (never a path from an argument or the data)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` on any Hadoop file system (atomic on HDFS)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def publish(spark: SparkSession, staging: str, target: str, prefix: str | tuple[str, ...] | Callable[[str], bool]) -> None:
    """Move everything in ``staging`` to ``target`` in place of earlier entries that begin with ``prefix``
    (or with one of several), or whose name it holds for.

    Earlier entries are kept under ``target/_replaced-<id>``. If a move fails, the error says so and what
    is not yet published stays in ``staging``.
    """
    fs, source = _fs_path(spark, staging)
    if not fs.exists(source):
        return

    def move(name: str, src: str, dst: str) -> None:
        if not rename_path(spark, f"{src}/{name}", f"{dst}/{name}"):
            raise OSError(f"cannot move {src}/{name} to {dst}")

    aside = f"{target}/_replaced-{uuid.uuid4().hex}"
    for name in list_subdirs(spark, target) + list_files(spark, target):
        if prefix(name) if callable(prefix) else name.startswith(prefix):
            move(name, target, aside)
    for name in list_subdirs(spark, staging) + list_files(spark, staging):
        if not name.endswith(".crc") and name != "_SUCCESS":
            move(name, staging, target)
    remove_own_output(spark, staging)


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (none if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file from the driver on any Hadoop file system (fails if it exists)."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
