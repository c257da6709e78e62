"""Column expressions shared by the jobs. All are built-in Spark expressions, none is a UDF."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_code(c: str | Column) -> Column:
    """Comparison form of a code or flag: case and trailing spaces are ignored."""
    return F.lower(F.rtrim(col(c)))


def code_is(c: str | Column, value: str) -> Column:
    """``c`` equals the code ``value``, ignoring case and trailing spaces; null never matches."""
    return fold_code(c) == fold_code(F.lit(value))


def code_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` is one of the codes ``values``, ignoring case and trailing spaces."""
    return fold_code(c).isin(*[fold_code(F.lit(v)) for v in values])


def is_blank(c: str | Column) -> Column:
    """Null, empty or only spaces."""
    return F.coalesce(F.trim(col(c)) == F.lit(""), F.lit(True))


def key_part(c: str | Column, n: int, side: str = "right") -> Column:
    """``LEFT``/``RIGHT`` of a key's text; short input comes back whole, numbers become text."""
    text = col(c).cast("string")
    return F.right(text, F.lit(n)) if side == "right" else F.left(text, F.lit(n))


def day_key_to_date(c: str | Column) -> Column:
    return F.to_date(col(c).cast("string"), "yyyyMMdd")


def add_days(day_key: str | Column, n: int) -> Column:
    """Calendar addition on a day key: 20250131 + 1 day is 20250201."""
    return F.date_format(F.date_add(day_key_to_date(day_key), n), "yyyyMMdd").cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Midnights crossed from ``start`` to ``end``; time of day is ignored."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def month_of_day(day_key: str | Column) -> Column:
    """Month key of a day key (``yyyyMMdd div 100``)."""
    return F.floor(col(day_key) / 100).cast("int")


def months_index(month_key: str | Column) -> Column:
    """Months since year 0, so month keys can be subtracted."""
    m = col(month_key)
    return F.floor(m / 100).cast("int") * 12 + F.pmod(m, F.lit(100))


def next_campaign_id(max_id: str | Column, month_key: str | Column, on_overflow: str = "error") -> Column:
    """``CM`` + ``yyMM`` + the last three digits of ``max_id`` plus one, zero-padded; ``001`` if none.

    Past 999 the id no longer fits: raise (``on_overflow="error"``) or give null.
    """
    n = F.coalesce(F.right(col(max_id), F.lit(3)).cast("int"), F.lit(0)) + F.lit(1)
    new_id = F.concat(
        F.lit("CM"), F.right(col(month_key).cast("string"), F.lit(4)), F.lpad(n.cast("string"), 3, "0")
    )
    if on_overflow == "error":
        overflow = F.raise_error(F.concat(F.lit("campaign id counter exhausted for month "),
                                          col(month_key).cast("string")))
        return F.when(n > 999, overflow.cast("string")).otherwise(new_id)
    return F.when(n > 999, F.lit(None).cast("string")).otherwise(new_id)


def fill_placeholders(template: str | Column, values: Mapping[str, str | Column]) -> Column:
    """Replace each ``{name}`` of ``values`` in the template, one name at a time.

    Unknown placeholders stay as written; a null template gives ``""``.
    """
    out = F.coalesce(col(template), F.lit(""))
    for name, value in values.items():
        v = value if isinstance(value, Column) else F.lit(value)
        out = F.replace(out, F.lit("{" + name + "}"), F.coalesce(v.cast("string"), F.lit("")))
    return out


# Characters that file systems and transfer servers reject in names; each becomes "_".
RESERVED_NAME_CHARS = '\\/:*?"<>|'


def safe_file_name(name: str | Column) -> Column:
    return F.translate(col(name), RESERVED_NAME_CHARS, "_" * len(RESERVED_NAME_CHARS))


def remote_folder(folder: str | Column) -> Column:
    """Normalise a remote folder: backslashes become ``/`` and it starts and ends with one ``/``.

    A null or one-character folder is the root ``/``.
    """
    f = F.translate(F.trim(col(folder)), "\\", "/")
    inner = F.regexp_replace(f, r"^/+|/+$", "")
    return (
        F.when(f.isNull() | (F.length(f) < 2) | (inner == ""), F.lit("/"))
        .otherwise(F.concat(F.lit("/"), inner, F.lit("/")))
    )


def export_name(override: str | Column, template: str | Column, values: Mapping[str, str | Column],
                default: str | Column) -> Column:
    """File name: the override, else the filled template, else the default; made safe."""
    filled = F.when(col(template).isNotNull(), fill_placeholders(template, values))
    return safe_file_name(F.coalesce(col(override), filled, col(default)))


def overlay_params(base: str | Column, overrides: str | Column) -> Column:
    """Merge two text maps; a key of ``overrides`` wins, other keys are kept."""
    empty = F.create_map().cast("map<string,string>")
    return F.map_zip_with(
        F.coalesce(col(base), empty), F.coalesce(col(overrides), empty),
        lambda k, v1, v2: F.coalesce(v2, v1),
    )


def text_of(c: str | Column) -> Column:
    """Plain text form of a value (decimals keep their scale); null is empty text."""
    return F.coalesce(col(c).cast("string"), F.lit(""))


def as_bound_value(c: str | Column) -> Column:
    """A ``yyyy-MM-dd`` text loses its dashes, as date parameters are bound; others unchanged."""
    return F.when(col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.regexp_replace(col(c), "-", "")).otherwise(col(c))


def text_map(json_text: str | Column) -> Column:
    """Parse a JSON object into ``map<string,string>``; nested values stay JSON text."""
    return F.from_json(col(json_text), "map<string,string>")
