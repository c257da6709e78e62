"""Report parameters: validation up front and binding as data, never as SQL text.

Parameters arrive as text from a form or a run sheet. A name that is absent or ``None`` is
missing; ``""`` is a value. All missing names are reported together, sorted, before any data is
read. Values are then passed to Spark SQL as named arguments (``:name``), so a value holding
quotes or comment marks can never change the query.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class ParameterError(ValueError):
    """Raised before any scan when required parameters are missing."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__("Missing parameters: " + ", ".join(self.missing))


def missing_parameters(params: Mapping[str, object] | None, required: Iterable[str]) -> list[str]:
    params = params or {}
    return sorted(name for name in required if params.get(name) is None)


def check_parameters(params: Mapping[str, object] | None, required: Iterable[str]) -> None:
    missing = missing_parameters(params, required)
    if missing:
        raise ParameterError(missing)


def bind_value(value: object) -> object:
    """Value as bound: an ISO day ``yyyy-MM-dd`` becomes the number ``yyyyMMdd``; others unchanged."""
    if isinstance(value, str) and _ISO_DAY.match(value):
        return int(value.replace("-", ""))
    if isinstance(value, bool):
        return 1 if value else 0
    return value


def as_int(value: object) -> int:
    """Integer form of a day, month or count parameter (``2025-03-10`` gives ``20250310``)."""
    bound = bind_value(value)
    return int(float(bound)) if isinstance(bound, str) else int(bound)


def as_timestamp(value: object) -> dt.datetime:
    """A run time: a ``datetime``, a date or ``yyyy-MM-dd[ HH:mm:ss]`` text."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def resolve_builtins(params: Mapping[str, object], as_of: dt.datetime) -> dict[str, object]:
    """Fill ``today``, ``today_iso`` and ``now`` from the run time unless given."""
    out = {"today": as_of.strftime("%Y%m%d"), "today_iso": as_of.strftime("%Y-%m-%d"),
           "now": as_of.strftime("%Y%m%d_%H%M%S")}
    out.update(params)
    return out


def param_query(spark: SparkSession, sql: str, params: Mapping[str, object] | None,
                required: Iterable[str] = (), **frames: DataFrame) -> DataFrame:
    """Run Spark SQL with ``:name`` markers bound to checked parameter values.

    ``frames`` are DataFrames referenced as ``{name}`` in the text.
    """
    check_parameters(params, required)
    args = {name: bind_value(value) for name, value in (params or {}).items()
            if value is not None and re.search(r":" + re.escape(name) + r"\b", sql)}
    return spark.sql(sql, args=args, **frames)
