"""Ranked documents against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from headway.llm.ranked_search import Best, frequency_value, plant, rank_documents, search, terms_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute_force(docs, items, k):
    held = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    held = [(i, c, sum(c.values())) for i, c in held if c]
    count, length = len(held), sum(n for *_, n in held)
    df = Counter(t for _, c, _ in held for t in c)
    asked = {}
    for item_id, text in items:
        asked.setdefault(item_id, set()).update(_terms(text))
    out = []
    for item_id, terms in asked.items():
        scores = []
        for doc_id, tf, n in held:
            m = 100 - 50 + (50 * n * count) // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * tf[t]) // (1000 * tf[t] + 20 * m))
                for t in terms if t in tf)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if missing else doc_id, -score) for rank, (score, missing, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


def test_terms():
    odd = "Don't stop_9 ÉTÉ été x y A-Z\x7f\x80`{\n你好,KELVINK"
    assert [t.decode() for t in terms_of(odd.encode())] == _terms(odd)
    assert terms_of(None) == terms_of(b" .,") == []


@pytest.mark.parametrize("block_characters, tree_documents", [(4_000_000, 20_000), (300, 40)])
def test_equals_scoring_all(spark, documents, prose, block_characters, tree_documents):
    items = [(i, prose(12)) for i in range(12)] + [(3, prose(5)), (50, None), (51, " ... "), (52, "nowhere"), (None, prose(4)), (None, prose(4))]
    rows = [(i, prose(3 + i % 50)) for i in range(300)] + [(400 + i, items[1][1]) for i in range(40)]
    rows += [(600, None), (601, ""), (602, "!?"), (603, prose(8000)), (None, items[2][1]), (None, items[2][1]), (7, items[4][1])]
    out = rank_documents(documents(rows), spark.createDataFrame(items, "item_id long, text string"), 20, block_characters, tree_documents)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, out.collect()), key=repr) == _brute_force(rows, items, 20)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([(1, "a")]), none).count() == 0
    assert rank_documents(documents([]), one).count() == 0
    assert rank_documents(documents([(1, None)]), one).count() == 0


def test_branches_without_hope_are_left_out():
    rng = np.random.default_rng(5)
    vectors = sorted(tuple(np.sort(rng.choice(500, 12, replace=False))) for _ in range(4000))
    terms, tf, m = np.array(vectors).ravel(), rng.integers(1, 4, 48_000), rng.integers(50, 200, 4000)
    starts, ids = np.arange(0, 48_000, 12), np.arange(4000)
    tree, weights = plant(terms, tf, starts, m), np.zeros(500, np.int64)
    weights[[3, 9, 40, 41]] = 9000, 8000, 900, 800  # the rare terms come first
    best, all_ = Best(10), Best(10)
    seen = search(tree, ids, weights, best)
    all_.add(np.add.reduceat(weights[terms] * frequency_value(tf, np.repeat(m, 12)), starts), ids)
    assert best.ids.tolist() == all_.ids.tolist() and best.scores.tolist() == all_.scores.tolist()

    def branches(branch):
        return 1 + sum(map(branches, branch.below or []))

    assert seen < branches(tree) / 4
