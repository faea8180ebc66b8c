"""Near-duplicate classes against comparing all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from headway.llm.jaccard_join import link_in_buckets, near_duplicates, runs_for


def _brute_force(rows):
    def shingles(text):
        words = ["".join(filter(str.isalnum, w.lower())) for w in (text or "").split()]
        words = [w for w in words if w]
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    sets = [(i, shingles(t)) for i, t in rows]
    links, parent = Counter(), list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, (_, s) in enumerate(sets):
        for b in range(a):
            t = sets[b][1]
            if s == t or s and t and len(s & t) / len(s | t) >= 0.8:
                links[a] += 1
                links[b] += 1
                parent[root(a)] = root(b)
    least = {}
    for x, (i, _) in enumerate(sets):
        if i is not None:
            least[root(x)] = min(i, least.get(root(x), i))
    return sorted((i, least.get(root(x)), links[x]) for x, (i, _) in enumerate(rows))


@pytest.mark.parametrize("bucket_limit, part_size", [(1000, 1000), (20, 30)])
def test_equals_all_pairs(documents, prose, bucket_limit, part_size):
    rng = random.Random(4)
    rows = []

    def edited(text, edits):
        words = text.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = prose(1)
        return " ".join(words)

    shared = prose(60)
    for group in range(12):
        base = prose(rng.randint(30, 200))
        rows += [edited(base, rng.randint(0, 4)) for _ in range(rng.randint(1, 6))]
    large = prose(150)
    rows += [edited(large, rng.randint(0, 5)) for _ in range(90)]  # a group above the small limits
    rows += [f"{prose(80)} {shared} {prose(80)}" for _ in range(40)]  # a passage, not near duplicates
    rows += ["", None, "one", "One!", "two words", "a b c d e", "x " * 20_000]
    rows = list(enumerate(rows))
    out = near_duplicates(documents(rows), bucket_limit=bucket_limit, part_size=part_size).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in out) == _brute_force(rows)


def test_odd_tables(documents):
    assert near_duplicates(documents([])).count() == 0
    out = near_duplicates(documents([(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (None, "q")])).collect()
    assert sorted(((r.doc_id, r.class_id, r.n_links) for r in out), key=repr) == sorted([(None, 3, 2), (3, 3, 2), (3, 3, 2), (None, None, 0)], key=repr)


def test_more_recall_takes_more_runs():
    assert runs_for(0.9, 0.8) < runs_for(0.999, 0.8)
    assert runs_for(0.999, 0.95) < runs_for(0.999, 0.8)
    assert np.isfinite(runs_for(0.9999, 0.8))


def test_a_bucket_of_similar_sets_gives_one_link_less_than_sets():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 256, 128, dtype=np.uint8)
    sketches = np.array([np.where(rng.random(128) < 0.1, rng.integers(0, 256, 128), base) for _ in range(50)], np.uint8)
    path, ids = np.repeat([7, 9], 25), np.tile(np.arange(25), 2)
    a, b = link_in_buckets(path, ids, ids, sketches)
    assert len(a) == 48
    assert {x for x in a} | {x for x in b} == set(range(25))
    assert len(link_in_buckets(path, ids, np.zeros(50, np.int64), sketches)[0]) == 0
