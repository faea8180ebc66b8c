"""A Merkle manifest of a dataset: one root for all rows, and a short proof for each of them.

Every group of rows (a source, say) has a tree over its rows, and a tree over
the groups' roots joins them.  Trees are cut into aligned subtrees of equal
height.  Each is stored as one array in van Emde Boas order: split at half
height, the upper part first, then the lower subtrees one after another, each
laid out in the same way.  So a walk from a row to the root touches few places
near one another at every size of cache, and nodes are found by arithmetic.
The roots of all subtrees are the leaves of the next level of subtrees.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from headway.llm.staging import Staging

#: Characters of a digest.
DIGEST = 64
PROOF = ArrayType(StructType().add("left", StringType()).add("right", StringType()))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the UTF-8 byte count, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.concat(run["left"], digest, run["right"]).cast("binary"), 256))


@functools.lru_cache(maxsize=32)
def addresses(height: int, fanout: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a complete tree are stored: an array for each level, the root's first."""
    if height == 0:
        return (np.zeros(1, np.int64),)
    upper = (height + 1) // 2  # levels of the upper part; the lower subtrees have the rest
    top, bottom = addresses(upper - 1, fanout), addresses(height - upper, fanout)
    top_size, bottom_size = (sum(map(len, part)) for part in (top, bottom))
    starts = top_size + bottom_size * np.arange(fanout**upper)
    return (*top, *((starts[:, None] + level).ravel() for level in bottom))


def _height(leaves: int, fanout: int) -> int:
    height = 0
    while fanout**height < leaves:
        height += 1
    return height


def build_subtree(leaves: np.ndarray, height: int, fanout: int) -> np.ndarray:
    """All nodes over some digests, in van Emde Boas order; places without a node stay empty."""
    at = addresses(height, fanout)
    nodes = np.zeros(sum(map(len, at)), f"S{DIGEST}")
    nodes[at[height][: len(leaves)]] = leaves
    count = len(leaves)
    for level in range(height, 0, -1):
        below = nodes[at[level][:count]].tobytes()
        run = DIGEST * fanout
        above = [sha256(below[i : i + run]).hexdigest().encode() for i in range(0, len(below), run)]
        count = len(above)
        nodes[at[level - 1][:count]] = above
    return nodes


def siblings(nodes: np.ndarray, leaves: int, height: int, fanout: int) -> tuple[list[bytes], list[bytes], np.ndarray]:
    """What stands left and right of each node in its run, and for each leaf where these are, from the leaf up."""
    left, right, where = [], [], []
    at, count, place = addresses(height, fanout), leaves, np.arange(leaves)
    for level in range(height, 0, -1):
        here = nodes[at[level][:count]].tobytes()
        where.append(len(left) + place)
        for node in range(count):
            first = node - node % fanout
            left.append(here[first * DIGEST : node * DIGEST])
            right.append(here[(node + 1) * DIGEST : (first + fanout) * DIGEST])
        count, place = -(-count // fanout), place // fanout
    return left, right, np.array(where, np.int64).reshape(height, leaves).T


def _in_trees(rows: DataFrame, order: Sequence[str], staging: Staging) -> DataFrame:
    """``rows`` (tree, leaf, row) with each one's ``place`` in its tree and the tree's ``total``.

    One sort over all rows, then a count for each tree and part of that sort:
    a tree of any size is numbered without passing through one task.
    """
    part = F.shiftright("at", 33)  # the partition within monotonically_increasing_id
    placed = staging.write(rows.orderBy("tree", *order, "leaf").withColumn("at", F.monotonically_increasing_id()))
    runs = placed.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total")
    )
    return placed.withColumn("part", part).join(runs, ["tree", "part"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "total", "leaf", "row"
    )


def _grow(rows: DataFrame, fanout: int, height: int, staging: Staging) -> list[DataFrame]:
    """The stored subtrees over ``rows`` (tree, place, total, leaf, row), level by level until each tree has one root."""
    width = fanout**height

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, total in enumerate(batch["total"].to_pylist()):
                members = batch["members"][i].values
                members = members.take(pa.array(np.argsort(members.field("place").to_numpy())))
                leaves = np.array(members.field("leaf").to_pylist(), f"S{DIGEST}")
                nodes = build_subtree(leaves, min(height, _height(total, fanout)), fanout)
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c].slice(i, 1) for c in ("tree", "block", "total")),
                     pa.ListArray.from_arrays([0, len(members)], members.field("row")),
                     pa.array([nodes.tobytes()], pa.binary()), pa.array([nodes[0].decode()])],
                    ["tree", "block", "total", "rows", "nodes", "root"],
                )

    levels = []
    most = rows.agg(F.max("total")).first()[0] or 0
    while True:
        blocks = rows.groupBy("tree", F.floor(F.col("place") / width).alias("block")).agg(
            F.first("total").alias("total"), F.collect_list(F.struct("place", "leaf", "row")).alias("members"))
        stored = StructType().add("tree", "string").add("block", "long").add("total", "long")
        stored = stored.add("rows", ArrayType(rows.schema["row"].dataType)).add("nodes", "binary").add("root", "string")
        levels.append(staging.write(blocks.mapInArrow(build, stored)))
        if most <= width:
            return levels
        most = -(-most // width)
        rows = levels[-1].where(F.col("total") > width).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / width).alias("total"), F.col("root").alias("leaf"),
            F.struct(F.col("block").alias("block")).alias("row"))


def _roots(levels: list[DataFrame], width: int) -> DataFrame:
    """The root of every tree (tree, root)."""
    return functools.reduce(DataFrame.union, [blocks.where(F.col("total") <= width).select("tree", "root") for blocks in levels])


def _prove(levels: list[DataFrame], tops: DataFrame, fanout: int, height: int) -> DataFrame:
    """Every leaf's ``row`` with its tree's ``top`` and its proof, which ends with that of the tree (tree, top, proof)."""
    width = fanout**height

    def down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, total in enumerate(batch["total"].to_pylist()):
                rows, above = batch["rows"][i].values, batch["proof"][i].values
                levels_here = min(height, _height(total, fanout))
                left, right, where = siblings(np.frombuffer(batch["nodes"][i].as_py(), f"S{DIGEST}"), len(rows), levels_here, fanout)
                known = [pa.concat_arrays([pa.array(side, pa.binary()).cast(pa.string()), above.field(name)])
                         for side, name in ((left, "left"), (right, "right"))]
                where = np.hstack([where, np.broadcast_to(len(left) + np.arange(len(above)), (len(rows), len(above)))])
                runs = pa.StructArray.from_arrays([k.take(pa.array(where.ravel())) for k in known], ["left", "right"])
                same = pa.array(np.full(len(rows), i))
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(same), rows, batch["top"].take(same),
                     pa.ListArray.from_arrays(np.arange(len(rows) + 1) * where.shape[1], runs)],
                    ["tree", "row", "top", "proof"],
                )

    above = None
    for blocks in reversed(levels):
        known = blocks.where(F.col("total") <= width).select("tree", "block").join(tops, "tree").select("tree", "block", "top", "proof")
        if above is not None:
            known = known.union(above.select("tree", "row.block", "top", "proof"))
        schema = StructType().add("tree", "string").add("row", blocks.schema["rows"].dataType.elementType)
        schema = schema.add("top", tops.schema["top"].dataType).add("proof", PROOF)
        above = blocks.drop("root").join(known, ["tree", "block"]).mapInArrow(down, schema)
    return above


def build_manifest(rows: DataFrame, group: str, order: Sequence[str], leaf: str = "leaf", fanout: int = 3, height: int = 7) -> DataFrame:
    """Root and proof of every row, whose digest is in the column ``leaf``.

    The rows of a ``group`` ascend by ``order`` (ties by digest, nulls first)
    and every ``fanout`` consecutive nodes are hashed into one, the last run
    having fewer, until one is left: the group's ``subroot``.  The subroots, by
    group (null first, then bytewise), lead to ``root`` in the same way.
    ``proof`` holds for each run on the way from the row to the root what
    stands to the left and right of the way; :func:`folded` follows it.

    Returns the columns of ``rows`` (of those names, the new ones) with
    subroot, root and proof.  Rows that are equal in all columns have leaves
    of their own; an empty table gives no rows.  A task holds subtrees of
    ``fanout ** height`` rows, whatever the size of a group.
    """
    staging = Staging(rows.sparkSession, "manifest")
    carried = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    # A null group sorts first, and apart from an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(leaf).alias("leaf"), F.struct(*carried).alias("row"))
    lower = _grow(_in_trees(leaves, [f"row.{c}" for c in order], staging), fanout, height, staging)
    subroots = _roots(lower, fanout**height).select(
        F.lit("").alias("tree"), F.col("root").alias("leaf"), F.struct(F.col("tree").alias("of"), F.col("root").alias("subroot")).alias("row"))
    upper = _grow(_in_trees(subroots, ["row.of"], staging), fanout, height, staging)
    root = _roots(upper, fanout**height).select("tree", F.struct("root").alias("top"), F.array().cast(PROOF).alias("proof"))
    tops = _prove(upper, root, fanout, height).select(
        F.col("row.of").alias("tree"), F.struct("row.subroot", "top.root").alias("top"), "proof")
    return _prove(lower, tops, fanout, height).select("row.*", "top.subroot", "top.root", "proof")
