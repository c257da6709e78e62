"""Shared fixtures: a local Spark session and a DuckDB connection over the same test tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("inactive_base", "call_feedback", "feedback_codes", "card_movements", "store_preference",
          "credit_cards", "contact_consent", "contact_profile", "do_not_contact", "campaign_headers",
          "risk_scores", "run_log")


def data_root(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardinal-tests-")
    session = (
        SparkSession.builder.master("local[4]").appName("cardinal-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01")) if v == v else v
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, sql: str, root: str, columns=None):
    """The Spark result equals the DuckDB result of the same question as a bag of rows (column order included)."""
    got_cols = df.columns
    if columns is not None:
        assert got_cols == list(columns)
    rel = duck(root).sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in got_cols], (rel.columns, got_cols)
    want = bag(rel.fetchall())
    got = bag(tuple(r) for r in df.collect())
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
