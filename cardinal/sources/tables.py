"""Declared schemas of the CRM source tables and a reader that applies them.

Every source is read with its declared schema, never inferred, so a file that drifts fails
loudly instead of silently changing column types downstream. Tables are Parquet folders or
files named after the table under one root (``<root>/<name>.parquet``); any Hadoop URI works.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "inactive_base": _schema(
        ("customer_id", S), ("segment", S), ("months_inactive", I), ("call_center", S),
        ("exclusion_type", S), ("month_key", I),
    ),
    "call_feedback": _schema(
        ("call_id", L), ("customer_id", S), ("day_key", I), ("month_key", I), ("feedback_code", I),
        ("campaign_kind", S), ("provider", S), ("agent_id", S), ("called_at", TS), ("loaded_at", TS),
        ("notes", S),
    ),
    "feedback_codes": _schema(("code", I), ("result", S), ("reason", S), ("subreason", S)),
    "card_movements": _schema(
        ("movement_id", L), ("customer_id", S), ("day_key", I), ("month_key", I), ("posted_at", TS),
        ("amount", MONEY), ("category", I), ("business", S), ("merchant_name", S),
    ),
    "store_preference": _schema(
        ("customer_id", S), ("week_key", I), ("recommendation", S), ("has_loyalty", I),
        ("uses_card", I), ("score", D), ("model_run_at", TS),
    ),
    "credit_cards": _schema(
        ("customer_id", S), ("month_key", I), ("card_status", S), ("card_number", S),
        ("product", S), ("opened_on", T.DateType()),
    ),
    "contact_consent": _schema(
        ("doc_type", I), ("doc_number", S), ("consent_flag", S), ("updated_at", TS),
        ("source_system", S),
    ),
    "contact_profile": _schema(
        ("customer_id", S), ("name", S), ("email", S), ("phone", S), ("email_flag", I),
        ("sms_flag", I), ("social_flag", I), ("contact_status", S), ("card_number", S),
        ("card_state", S), ("loyalty", S), ("store_format", S), ("age", I), ("region", S),
        ("province", S), ("district", S), ("gender", S), ("credit_line", MONEY),
        ("blocklist_flag", I), ("opt_out_flag", I), ("no_data_use_flag", I),
    ),
    "do_not_contact": _schema(
        ("list_name", S), ("doc_type", I), ("doc_number", S), ("alt_value", S),
        ("registered_at", TS),
    ),
    "campaign_headers": _schema(
        ("month_key", I), ("campaign_id", S), ("business", S), ("campaign_name", S),
        ("start_day", S), ("end_day", S), ("objective", S), ("is_open", I),
        ("is_specific_group", I), ("mechanic", S), ("incentive", S), ("updated_at", TS),
    ),
    "risk_scores": _schema(
        ("customer_id", S), ("month_key", I), ("risk_score", D), ("model_version", S),
        ("scored_at", TS),
    ),
    "run_log": _schema(
        ("process_id", S), ("process_name", S), ("started_at", TS), ("finished_at", TS),
        ("duration_seconds", D), ("row_count", L), ("status", S), ("error_message", S),
        ("parameters_json", S), ("export_options_json", S),
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables(Mapping[str, DataFrame]):
    """Lazily read source tables of one root, by name: ``tables["call_feedback"]``.

    Entries can be replaced with ``with_tables`` so a job can run on derived or staged inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def __iter__(self):
        return iter(SCHEMAS if self.root else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_tables(self, **frames: DataFrame) -> "Tables":
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)

    def only(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self[name] for name in names}
