"""Relational steps shared by the campaign and report jobs, as DataFrame transforms.

Every step returns a new DataFrame: a keyed update is a projection over a left join, a delete is
an anti-join, a flag is a membership join against distinct keys. All keyed steps join on
equi-join keys so Spark can pick broadcast, shuffled-hash or sort-merge joins at run time
(adaptive execution measures the real sizes first).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardinal.functions.columns import col, text_of
from cardinal.session import materialize

_MARK = "_cardinal_matched"


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key in ``order`` (row 1 of ``ROW_NUMBER``).

    Planned as a window with a group limit: each map task keeps only its best row per key before
    the shuffle, so a hot key costs one row per task, not its whole group.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def update_from(target: DataFrame, source: DataFrame, keys: Sequence[tuple[Column, str]],
                assignments: Mapping[str, str], order: Sequence[Column],
                matched_as: str | None = None) -> DataFrame:
    """``UPDATE target SET ... FROM target JOIN source``: the row count never changes.

    ``keys`` pairs a target expression with a source column. Where several source rows match,
    the first in ``order`` is used. A match overwrites the target value, even with null; no
    match keeps the old value. ``matched_as`` names an optional boolean match column.
    """
    src_keys = [s for _, s in keys]
    src = first_per_key(source, src_keys, order).select(
        *[F.col(s).alias(f"_k{i}") for i, s in enumerate(src_keys)],
        *[F.col(v).alias(f"_v{i}") for i, v in enumerate(assignments.values())],
        F.lit(True).alias(_MARK),
    )
    cond = [t == F.col(f"_k{i}") for i, (t, _) in enumerate(keys)]
    joined = target.join(src, on=cond, how="left")
    matched = F.col(_MARK).isNotNull()
    out = joined.withColumns({
        name: F.when(matched, F.col(f"_v{i}")).otherwise(F.col(name))
        for i, name in enumerate(assignments.keys())
    })
    if matched_as:
        out = out.withColumn(matched_as, matched)
    return out.drop(*[f"_k{i}" for i in range(len(keys))], *[f"_v{i}" for i in range(len(assignments))], _MARK)


def lookup_by_document(df: DataFrame, lookup: DataFrame, id_col: str, widths: Sequence[tuple[int, int]], value: Column,
                       name: str, matched_as: str | None = None) -> DataFrame:
    """Add ``name``: ``value`` of the ``lookup`` rows whose document an id ends in, null if there are none.

    For each ``(doc_type, width)``, rows of that ``doc_type`` match whose ``doc_number`` equals the last ``width``
    characters of the id; where several types match, the last one in ``widths`` counts. Of several rows for one document the
    smallest ``value`` counts. The id's own type digit is not checked.

    ``lookup`` is read and shuffled once: its rows are reduced to the few distinct documents and values for each ending of
    the shortest width, which every match shares.
    """
    shortest = min(width for _, width in widths)
    known = lookup.where(F.col("doc_type").isin([t for t, _ in widths])).select(
        F.right("doc_number", F.lit(shortest)).alias("_ending"), F.struct("doc_type", "doc_number", value.alias("value")).alias("_row"))
    index = known.where(F.col("_ending").isNotNull()).groupBy("_ending").agg(F.collect_set("_row").alias("_rows"))
    joined = df.join(index, F.right(F.col(id_col), F.lit(shortest)) == F.col("_ending"), "left")

    def matches(doc_type: int, width: int) -> Column:
        return F.filter("_rows", lambda r: (r.doc_type == doc_type) & (r.doc_number == F.right(F.col(id_col), F.lit(width))))

    found = F.coalesce(*(F.when(F.size(matches(*w)) > 0, matches(*w)) for w in reversed(widths)))
    out = joined.withColumn(name, F.array_min(F.transform(found, lambda r: r.value)))
    return (out.withColumn(matched_as, found.isNotNull()) if matched_as else out).drop("_ending", "_rows")


def keys_of(df: DataFrame, key: Column, name: str = "_key") -> DataFrame:
    """Distinct non-null values of ``key``: the build side of a membership test."""
    return df.select(key.alias(name)).where(F.col(name).isNotNull()).distinct()


def flag_matching(df: DataFrame, key: Column, lists: DataFrame, list_key: Column, flag: str,
                  value=1) -> DataFrame:
    """Set ``flag`` to ``value`` where ``key`` is in ``lists``; other rows keep theirs."""
    k = keys_of(lists, list_key, "_flag_key")
    joined = df.join(k, on=key == F.col("_flag_key"), how="left")
    return joined.withColumn(
        flag, F.when(F.col("_flag_key").isNotNull(), F.lit(value)).otherwise(F.col(flag))
    ).drop("_flag_key")


def keep_matching(df: DataFrame, key: Column, other: DataFrame, other_key: Column) -> DataFrame:
    """``WHERE key IN (SELECT ...)``: a semi-join, which never multiplies rows, so ``other`` may repeat its keys."""
    return df.join(other.select(other_key.alias("_semi_key")), on=key == F.col("_semi_key"), how="left_semi")


def split_segments(df: DataFrame, rules: Sequence[tuple[str, Column]], label: str = "label") -> DataFrame:
    """Send rows to named lists by predicate in one pass; a row may reach several lists.

    Unmatched rows are dropped and duplicates kept.
    """
    hits = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return df.withColumn(label, F.explode(F.filter(hits, lambda x: x.isNotNull())))


def union_tagged(parts: Mapping[str, DataFrame], tag: str = "label") -> DataFrame:
    """``UNION ALL`` of several frames with a label per branch; missing columns are null."""
    frames = [df.withColumn(tag, F.lit(name)) for name, df in parts.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(tag, *[c for c in out.columns if c != tag])


def search_rows(df: DataFrame, text: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows where any column's text contains ``text`` as a literal, ignoring case.

    Null reads as empty text. Accents are not folded.
    """
    needle = F.lower(F.lit(text))
    names = list(cols) if cols else df.columns
    hit = F.lit(False)
    for name in names:
        hit = hit | F.contains(F.lower(text_of(name)), needle)
    return df.where(hit)


def page(df: DataFrame, order: Sequence[Column], page_no: int, page_size: int, position: str = "position",
         shallow: int = 100_000) -> DataFrame:
    """Rows ``(page_no-1)*size+1 .. page_no*size`` of ``df`` in ``order``, with their position.

    Up to ``shallow`` rows deep, each task keeps only its own first rows. Deeper pages are read from a
    sorted copy, so that only the page itself leaves its tasks.
    """
    upto = page_no * page_size
    if upto > shallow:
        return _sorted_range(df, order, upto - page_size, upto, position)
    top = df.orderBy(*order).limit(upto)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col(position) > (page_no - 1) * page_size)


def _sorted_range(df: DataFrame, order: Sequence[Column], after: int, upto: int, position: str) -> DataFrame:
    """Rows ``after + 1 .. upto`` in ``order``: sorted ranges are written and counted, and those with the rows are read."""
    # The id's upper bits number the sorted ranges, its lower 33 bits the rows within one.
    rows = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "pages")
    counts = rows.groupBy(F.shiftright("_id", 33).alias("part")).count().orderBy("part").collect()  # one row for each task
    before, held = 0, F.lit(False)
    place = F.lit(None).cast("long")
    for part, count in counts:
        first, last = max(after - before, 0), min(upto - before, count)
        if first < last:
            inside = F.col("_id").between((part << 33) + first, (part << 33) + last - 1)
            place = F.when(inside, F.col("_id") - (part << 33) + before + 1).otherwise(place)
            held = held | inside
        before += count
    return rows.where(held).withColumn(position, place).drop("_id")


def top_rows(df: DataFrame, order: Sequence[Column], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with position 1..n; each task keeps only its own top ``n``."""
    return page(df, order, 1, n, position).withColumn(position, F.col(position).cast("int"))


def top_distinct(df: DataFrame, key: str, value: str, n: int, position: str = "position") -> DataFrame:
    """The ``n`` rows with the largest ``value``, then smallest ``key``, counting each ``key`` once.

    Copies of a key are equal rows; rows without a value do not count. Every row of the answer has one
    of the ``n`` largest distinct values, so only rows from the smallest of these on lose their copies.
    """
    largest = df.where(F.col(value).isNotNull()).select(value).distinct().orderBy(F.desc(value)).limit(n)
    least = largest.agg(F.min(value)).first()[0]
    once = df.where(F.col(value) >= F.lit(least)).dropDuplicates([key])
    return top_rows(once, [F.desc(value), F.asc(key)], n, position)


def column_widths(df: DataFrame, minimum_pad: int = 4, cap: int = 60) -> DataFrame:
    """Spreadsheet widths: per column ``min(cap, pad + max(len(name), longest text))`` over all rows."""
    names = df.columns
    longest = df.agg(*[F.max(F.length(text_of(c))).alias(f"c{i}") for i, c in enumerate(names)])
    stacked = longest.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).alias("longest"))
        for i, c in enumerate(names)
    ])).alias("w")).select("w.*")
    return stacked.select(
        "position", "column_name",
        F.least(F.lit(cap), F.lit(minimum_pad) + F.greatest(F.length("column_name"), F.col("longest")))
        .cast("int").alias("width"),
    )
