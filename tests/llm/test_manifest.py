"""The manifest's roots and proofs against plain hashing, run by run."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from headway.llm.manifest import addresses, build_manifest, build_subtree, folded, row_digest


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, fanout):
    """Root, and for each leaf its siblings from the leaf up."""
    proofs, above = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for node in run:
                for leaf in above[node]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < node), "".join(nodes[j] for j in run if j > node)))
        nodes, above = [_hash(*(nodes[j] for j in run)) for run in runs], [sum((above[j] for j in run), []) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("fanout, height", [(3, 7), (3, 2), (2, 1)])
def test_equals_plain_hashing(spark, fanout, height):
    rows = [(i * 7 % 101, "big", f"text {i}") for i in range(101)] + [(i, "small", "é\n") for i in range(4)]
    rows += [(5, None, None), (6, "", ""), (None, "big", "x"), (None, "big", "a")] + [(9, "same", "z")] * 5
    rows += [(1, f"s{i}", "one") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("taken"))
    leaves = docs.withColumn("leaf", row_digest([F.col(c) for c in ("doc_id", "source", "text")]))
    groups = defaultdict(list)
    for row in rows:
        written = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        groups[row[1]].append((row[0] is not None, row[0] or 0, _hash(written)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    lower = {name: _tree([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    root, upper = _tree([lower[name][0] for name in names], fanout)
    expected = []
    for name, above in zip(names, upper):
        for (known, doc_id, leaf), proof in zip(sorted(groups[name]), lower[name][1]):
            expected.append((doc_id if known else None, name, leaf, lower[name][0], root, tuple(proof + above)))
    out = build_manifest(leaves, "source", ["doc_id"], fanout=fanout, height=height)
    got = out.withColumn("again", folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got), key=repr) == sorted(expected, key=repr)
    assert {r.again for r in got} == {root}


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, source string, leaf string")
    assert build_manifest(rows, "source", ["doc_id"]).count() == 0


def test_subtrees_lie_together():
    for height in range(8):
        at = addresses(height, 3)
        assert sorted(np.concatenate(at)) == list(range(sum(3**i for i in range(height + 1))))
    # Height 3: two levels on top, then nine subtrees of a node and its three leaves.
    assert [a.tolist() for a in addresses(3, 3)[:2]] == [[0], [1, 2, 3]]
    assert addresses(3, 3)[2].tolist() == list(range(4, 40, 4))
    assert addresses(3, 3)[3][:6].tolist() == [5, 6, 7, 9, 10, 11]


def test_incomplete_runs_are_hashed_too():
    leaves = [_hash(str(i)) for i in range(4)]
    nodes = build_subtree(np.array(leaves, "S64"), 2, 3)
    assert nodes[0].decode() == _hash(_hash(*leaves[:3]), _hash(leaves[3]))
