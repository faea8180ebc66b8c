"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.staging import Staging


def connected_components(edges: DataFrame, staging: Staging) -> DataFrame:
    """``edges`` (a, b: long) to (node, root), the root being the smallest node of the component.

    Alternates two steps that hang each node below the smallest node it knows
    of, until every component is a star.  A node's neighbours are only ever
    reduced to their minimum, never gathered, and each round is a written
    table, so lineage stays short.
    """
    now = staging.write(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        # Larger neighbours of a node hang below the smallest neighbour.
        hung = now.select(F.col("b").alias("a"), F.col("a").alias("v")).join(least, "a").select(F.col("v").alias("a"), F.col("root").alias("b"))
        hung = staging.write(hung.where("a <> b").distinct())
        # Smaller neighbours and the node itself hang below the smallest of them.
        least = hung.groupBy("a").agg(F.min("b").alias("root"))
        moved = hung.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        then = staging.write(moved.union(least.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        state = tuple(then.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        staging.drop(hung, now)
        now = then
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        before = state
