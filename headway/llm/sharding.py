"""Placing documents into shards by a hierarchical weighted hash tree.

A shard is found by descending region, rack and shard levels; at each level the
child with the smallest draw wins.  A shard draws ``-ln(u) / weight`` with ``u``
hashed from the document key and the shard's name.  A rack or region draws the
smallest of what its shards draw, which is distributed as one draw with their
summed weight: each child wins in proportion to its weight.  When a subtree
gains weight, the rows it wins thereby are those of the shards that gained, so
rows move only into or out of shards whose weights changed, and a tree built
for n shards places rows as one that grew to n.  Everything is built-in column
expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Node:
    """A region, rack or shard.  An inner node weighs what its children weigh together."""

    name: str
    children: tuple["Node", ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.own_weight


def balanced_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> Node:
    """``shards`` equal shards dealt to racks and regions in order."""
    leaves = [Node(f"shard-{i}", shard=i) for i in range(shards)]
    racks = [
        Node(f"rack-{i // per_rack}", tuple(leaves[i : i + per_rack])) for i in range(0, shards, per_rack)
    ]
    regions = [
        Node(f"region-{i // racks_per_region}", tuple(racks[i : i + racks_per_region]))
        for i in range(0, len(racks), racks_per_region)
    ]
    return Node("root", tuple(regions))


def with_new_shard(tree: Node, shard: int, weight: float = 1.0) -> Node:
    """``tree`` and one more shard in a region of its own; rows move only into the new shard."""
    leaf = Node(f"shard-{shard}", shard=shard, own_weight=weight)
    region = Node(f"region-of-shard-{shard}", (Node(f"rack-of-shard-{shard}", (leaf,)),))
    return Node(tree.name, (*tree.children, region))


def _draw(key: Column, node: Node) -> Column:
    """The smallest draw of the shards below ``node`` that have a weight."""
    if node.children:
        draws = [_draw(key, c) for c in node.children if c.weight > 0]
        return F.least(*draws) if len(draws) > 1 else draws[0]
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11)  # 53 random bits
    return -F.log((bits + F.lit(0.5)) / F.lit(2.0**53)) / F.lit(float(node.weight))


def shard_of(key: Column, tree: Node) -> Column:
    """The shard (int) where ``key`` belongs; children of weight 0 take nothing, a null key has its own fixed shard."""
    if not tree.children:
        return F.lit(tree.shard)
    able = [c for c in tree.children if c.weight > 0]
    if len(able) == 1:
        return shard_of(key, able[0])
    best = F.array_min(F.array(*[F.struct(_draw(key, c).alias("draw"), F.lit(i).alias("i")) for i, c in enumerate(able)]))["i"]
    choice = F.when(best == 0, shard_of(key, able[0]))
    for i, child in enumerate(able[1:], 1):
        choice = choice.when(best == i, shard_of(key, child))
    return choice


def number_within(df: DataFrame, group: str, order: list[str], out: str, rows_per_bucket: int = 200_000) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, however large the group.

    Rows are cut into hashed buckets of about ``rows_per_bucket``; each bucket
    is numbered by itself, after the rows of the buckets before it.  Rows equal
    in all of ``order`` are numbered in any order.
    """
    spark = df.sparkSession
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows_per_bucket))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = (
        df.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.sum("_n").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_n"))
        .drop("_n")
    )
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        df.join(before, [group, "_bucket"])
        .withColumn(out, F.col("_before") + place - 1)
        .drop("_bucket", "_before")
    )


def shard_documents(docs: DataFrame, tree: Node, grown: Node | None = None) -> DataFrame:
    """Shard and slot of every document, and its shard in the ``grown`` tree.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, shard,
    slot (from 0 without gaps in each shard) and grown_shard.  A null text has
    no bytes; rows that repeat a doc_id go to one shard and get slots of their
    own; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        (shard_of(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    return number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")
