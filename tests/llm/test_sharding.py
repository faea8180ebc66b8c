"""Hierarchical hash placement: proportions, confined movement, gapless slots."""

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from headway.llm.sharding import Node, balanced_tree, shard_documents, shard_of, with_new_shard


def _places(spark, *trees, n=20_000):
    keys = spark.range(n)
    return keys.select(*[shard_of(F.col("id"), t).alias(f"t{i}") for i, t in enumerate(trees)]).collect()


def test_new_shard_only_receives(spark):
    tree = balanced_tree(8)
    rows = _places(spark, tree, with_new_shard(tree, 8))
    moved = [r for r in rows if r.t0 != r.t1]
    assert {r.t1 for r in moved} == {8}
    assert 0.8 * len(rows) / 9 < len(moved) < 1.2 * len(rows) / 9
    counts = defaultdict(int)
    for r in rows:
        counts[r.t0] += 1
    assert set(counts) == set(range(8)) and max(counts.values()) < 1.15 * min(counts.values())


def test_trees_of_any_size_agree_as_if_grown(spark):
    trees = [balanced_tree(n) for n in range(1, 13)]
    grown = trees[0]
    for n in range(1, 12):
        grown = with_new_shard(grown, n)
    for r in _places(spark, *trees, grown, n=5000):
        for n in range(1, 12):
            assert r[n] in (r[n - 1], n)
        assert r[12] == r[11]


def test_weight_change_moves_rows_only_into_heavier_shard(spark):
    def tree(weight):
        racks = [Node(f"rack-{r}", (Node(f"s{2 * r}", shard=2 * r, own_weight=weight if r == 0 else 1.0), Node(f"s{2 * r + 1}", shard=2 * r + 1))) for r in range(4)]
        return Node("root", (Node("west", tuple(racks[:2])), Node("east", tuple(racks[2:]))))

    for r in _places(spark, tree(1.0), tree(3.0)):
        assert r.t1 in (r.t0, 0)


def test_slots_are_gapless_with_odd_rows(documents):
    rows = [(i, f"text {i} é") for i in range(300)] + [(7, "text 7 é")] * 40 + [(None, None)] * 5 + [(301, ""), (302, "x" * 100_000)]
    tree = balanced_tree(8)
    out = shard_documents(documents(rows), tree, with_new_shard(tree, 8)).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == len(rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    text = dict(rows)
    for r in out:
        data = (text[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
    assert shard_documents(documents([]), tree).count() == 0
