"""Documents chosen so that domains, languages and sources meet target shares of the tokens.

The shares form a tree. From the root down, each node's budget is dealt to its children by weight, but
none gets more than its documents can fill in the allowed number of epochs; what one child cannot use
goes to its siblings, and only what a whole family cannot use goes to the families beside it. Each
leaf then passes through its documents in a seeded order, epoch after epoch, until its budget is used.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardinal.operators.numbering import running_total
from cardinal.session import materialize
from cardinal.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
#: Target shares among siblings. Values without one share by their own tokens, as whole levels do.
SHARES = {"domain": {"notes": 0.1, "articles": 0.55, "long reads": 0.35},
          "lang": {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}}
EPOCHS = 4
SEED = 17


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], shares: Mapping[str, Mapping[str, float]],
                 budget: float | None, epochs: int) -> DataFrame:
    """Column ``budget`` for each leaf of ``leaves(*levels, tokens)``.

    ``budget`` none: the least total that lets every leaf use all its documents once, as far as the
    allowed epochs permit.
    """
    def dealt(total, limit: bool) -> DataFrame:
        def family_of(depth: int):
            return Window.partitionBy(*levels[:depth]) if depth else Window.partitionBy(F.lit(0))

        # From the leaves up: what each node can use, which is nothing below a weight of 0.
        most = F.col("tokens") * epochs if limit else F.lit(float("inf"))
        tree, below = {}, leaves.withColumn("room", F.when(F.col("tokens") > 0, most.cast("double")).otherwise(0.0))
        for depth in reversed(range(len(levels))):
            targets = F.create_map(*(F.lit(x) for pair in shares.get(levels[depth], {"": 0.0}).items() for x in pair))
            own = F.col("tokens") / F.greatest(F.sum("tokens").over(family_of(depth)), F.lit(1))
            below = tree[depth] = below.groupBy(*levels[:depth + 1]).agg(
                F.sum("tokens").cast("double").alias("tokens"), F.sum("room").alias("room")) \
                .withColumn("weight", F.coalesce(targets[F.col(levels[depth])], own)) \
                .withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))

        nodes = None
        for depth, level in enumerate(levels):
            above, family, children = list(levels[:depth]), family_of(depth), tree[depth]
            if nodes is None:
                children = children.withColumn("given", F.lit(float(total)))
            else:
                children = children.join(nodes.select(*above, F.col("budget").alias("given")), above)
            by_room = family.orderBy(F.col("room") / F.greatest("weight", F.lit(1e-12)), level)
            before = by_room.rowsBetween(Window.unboundedPreceding, -1)
            filled = F.coalesce(F.sum("room").over(before), F.lit(0.0))
            waiting = F.sum("weight").over(family) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
            full = filled + F.col("room") / F.greatest("weight", F.lit(1e-12)) * waiting <= F.col("given")
            children = children.withColumn("full", full)
            rest = F.col("given") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0.0))
            open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
            nodes = children.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(
                rest * F.col("weight") / F.greatest(open_weight, F.lit(1e-12))))
        return nodes.select(*levels, "tokens", "budget")

    if budget is None:
        needed = dealt(1.0, limit=False).where("budget > 0").agg(F.max(F.col("tokens") / F.col("budget"))).first()[0]
        budget = needed or 0.0
    return dealt(budget, limit=True)


def mix_sources(docs: DataFrame, levels: Sequence[str] = LEVELS, shares: Mapping[str, Mapping[str, float]] = SHARES,
                budget: float | None = None, epochs: int = EPOCHS, seed: int = SEED) -> DataFrame:
    """``doc_id``, the levels, ``tokens, epoch, place`` for every use of a document.

    ``docs`` has ``doc_id, tokens`` and a text column for each level. A document is in the result once for
    each epoch that reaches it, none if its leaf's budget ends before it; ``place`` sorts an epoch. The
    last document that a budget reaches is taken whole. ``budget`` counts tokens in all; see
    ``leaf_budgets`` for none. Null levels are a value of their own (``unknown``), null tokens count as 0,
    rows that repeat a ``doc_id`` are documents of their own, and an empty table gives no rows.
    """
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("tokens").cast("long"), F.lit(0)).alias("tokens"),
        *(F.coalesce(F.col(level).cast("string"), F.lit("unknown")).alias(level) for level in levels)), "mixing")
    leaves = materialize(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mixing")
    budgets = materialize(leaf_budgets(leaves, levels, shares, budget, epochs).select(
        *levels, F.floor((F.col("budget") + 1e-6) / F.greatest("tokens", F.lit(1))).cast("int").alias("whole"),
        F.col("budget"), F.col("tokens").alias("leaf_tokens")), "mixing")
    keyed = rows.join(budgets, list(levels)).withColumn("order", F.xxhash64(F.lit(seed), "whole", "doc_id"))
    placed = running_total(keyed, list(levels), ["order", "doc_id"], F.col("tokens"), "before")
    rest = F.col("budget") - F.col("whole") * F.col("leaf_tokens")
    uses = F.col("whole") + (F.col("before") + 1e-3 < rest).cast("int")
    return placed.withColumn("uses", uses).where("uses > 0") \
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1))) \
        .select("doc_id", *levels, "tokens", "epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id").alias("place"))


def with_domain(docs: DataFrame) -> DataFrame:
    """``doc_id, domain, lang, source, tokens`` of documents: the domain by length, words as tokens."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    domain = F.when(F.length(text) < 1000, "notes").when(F.length(text) < 10000, "articles").otherwise("long reads")
    return docs.select("doc_id", domain.alias("domain"), "lang", "source", F.regexp_count(text, F.lit(r"\S+")).alias("tokens"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to the target shares, with as many tokens in all as they hold."""
    docs = materialize(with_domain(read_table(spark, root, "documents")), "mixing")
    return mix_sources(docs, budget=float(docs.agg(F.sum("tokens")).first()[0] or 0))
