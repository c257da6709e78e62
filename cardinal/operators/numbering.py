"""Running totals and maximums within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardinal.session import materialize


def running(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: Mapping[str, tuple[Callable, Column]]) -> DataFrame:
    """Add a column for each of ``values``: its sum or maximum over the rows before this one in its group.

    Each value is ``(F.sum, column)`` or ``(F.max, column)``; without rows before, the result is null. ``order`` must
    tell a group's rows apart; rows equal in it are taken in any order. A window over the group would bring all of it to
    one task, so rows are spread by ranges of group and order instead: each range is reduced on its own and goes on
    from the ranges before it.
    """
    held = {name: f"_value{i}" for i, name in enumerate(values)}
    ranged = materialize(
        df.withColumns({held[name]: value for name, (_, value) in values.items()})
        .repartitionByRange(*groups, *order).withColumn("_range", F.spark_partition_id()), "running")
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*groups, "_range").agg(*(reduce(held[n]).alias(held[n]) for n, (reduce, _) in values.items()))
    offsets = totals.select(*(F.col(g).alias(f"_{g}") for g in groups), F.col("_range").alias("_of"),
                            *(reduce(held[n]).over(earlier).alias(f"{held[n]}_offset") for n, (reduce, _) in values.items()))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups]
    joined = ranged.withColumns({f"{held[n]}_inside": reduce(held[n]).over(inside) for n, (reduce, _) in values.items()}) \
        .join(offsets, [F.col("_range") == F.col("_of"), *same])

    def combined(name: str) -> Column:
        offset, within = F.col(f"{held[name]}_offset"), F.col(f"{held[name]}_inside")
        both = F.greatest(offset, within) if values[name][0] is F.max else offset + within
        return F.coalesce(both, offset, within).alias(name)

    return joined.select(*df.columns, *map(combined, values))


def running_total(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows before this one in its group, as ``running`` does.

    With ``F.lit(1)`` as value it numbers the rows of a group from 0. Null values count as 0.
    """
    totals = running(df, groups, order, {name: (F.sum, F.coalesce(value, F.lit(0)).cast("long"))})
    return totals.withColumn(name, F.coalesce(name, F.lit(0)))
