"""Connected components of an edge table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cardinal.session import new_run_dir


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest node among them.

    ``large``: only neighbours above the node move; otherwise only those below it and itself. Both
    keep the components and shorten the paths to each component's smallest node.
    """
    if large:
        links = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    else:
        links = edges
    least = links.groupBy("node").agg(F.min("low").alias("least")) \
        .withColumn("least", F.least("node", "least"))
    moved = links.join(least, "node")
    if large:
        out = moved.where(F.col("low") > F.col("node")).select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        out = moved.select(F.col("low").alias("node"), F.col("least").alias("low")) \
            .unionByName(least.select("node", F.col("least").alias("low")))
    return out.where("node != low").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node of an edge: the smallest node it is connected to.

    Edges with a null end and loops are ignored (a node with loops only gets no row). Alternates two
    star operations until nothing changes, which takes about log(longest path) rounds; every round
    is written to the shared folder. A node with very many edges is reduced to one row per task
    before each shuffle.
    """
    spark = edges.sparkSession
    ends = [F.col(left), F.col(right)]
    current = edges.where(ends[0] != ends[1]) \
        .select(F.greatest(*ends).alias("node"), F.least(*ends).alias("low")).distinct()
    before = None
    while True:
        seen, path = Observation(), new_run_dir(spark, "components")
        step = _star(_star(current, large=True), large=False) if before is not None else current
        step.observe(seen, F.count(F.lit(1)).alias("rows"),
                     F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")).alias("sum")) \
            .write.parquet(path)
        current = spark.read.schema(current.schema).parquet(path)
        after = (seen.get["rows"], seen.get["sum"])
        if after == before or not after[0]:
            break
        before = after
    return current.select("node", F.col("low").alias("component")).unionByName(
        current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
