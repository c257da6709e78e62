"""Parallel reads of an operational database table over JDBC.

The table is split into ``parts`` ranges of a numeric column, one query per task, instead of
one cursor on one connection. Bounds are taken from the database with one pushed-down
``MIN``/``MAX`` query unless given.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, split_on: str,
                 properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of the split column, computed by the database."""
    probe = f"(SELECT MIN({split_on}) AS lo, MAX({split_on}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, probe, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def jdbc_options(table: str, split_on: str, parts: int, lower: int, upper: int,
                 fetch_size: int = 10_000) -> dict[str, str]:
    """Reader options for a range-partitioned read."""
    return {
        "dbtable": table, "partitionColumn": split_on, "numPartitions": str(max(1, parts)),
        "lowerBound": str(lower), "upperBound": str(max(upper, lower + 1)), "fetchsize": str(fetch_size),
    }


def scan_jdbc(spark: SparkSession, url: str, table: str, split_on: str, parts: int,
              lower: int | None = None, upper: int | None = None,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` in ``parts`` parallel ranges of ``split_on``; rows outside the bounds still
    land in the first or last range, so nothing is lost."""
    if lower is None or upper is None:
        lower, upper = split_bounds(spark, url, table, split_on, properties)
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in {**jdbc_options(table, split_on, parts, lower, upper), **dict(properties or {})}.items():
        reader = reader.option(key, value)
    return reader.load()
