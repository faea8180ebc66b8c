"""Planted benchmark items are found, copied or edited; clean documents are not."""

import random

import numpy as np

from headway.llm.decontamination import align, find_contamination
from headway.llm.words import WordHasher


def _plain_alignment(item, passage):
    score = np.zeros((len(item) + 1, len(passage) + 1))
    for i in range(1, len(item) + 1):
        for j in range(1, len(passage) + 1):
            hit = 1.0 if item[i - 1] == passage[j - 1] else -0.5
            score[i, j] = max(0, score[i - 1, j - 1] + hit, score[i - 1, j] - 0.5, score[i, j - 1] - 0.5)
    return score.max()


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = rng.integers(0, 5, rng.integers(1, 20)), rng.integers(0, 5, rng.integers(1, 40))
        score, begin, end = align(item, passage)
        assert score == _plain_alignment(item, passage)
        assert score == _plain_alignment(item, passage[begin:end])


def test_finds_copies_and_edited_copies(spark, documents, prose):
    rng = random.Random(6)
    items = [(i, prose(rng.randint(15, 60))) for i in range(20)]
    rows, planted = [(i, prose(200)) for i in range(100, 160)], set()
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 8):  # words changed, dropped and added
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [prose(1)] * rng.randint(0, 1)
        rows += [(200 + i, f"{prose(100)} {text.upper()}. {prose(50)}"), (300 + i, f"{prose(30)} {' '.join(words)} {prose(30)}")]
        planted |= {(200 + i, i), (300 + i, i)}
    rows += [(1, None), (2, ""), (3, "word " * 30_000), (None, items[0][1]), (4, items[1][1]), (4, items[1][1])]
    benchmark = spark.createDataFrame([*items, items[3], (50, None), (51, "hi"), (None, "a b c d")], "item_id long, text string")
    found = find_contamination(documents(rows), benchmark).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert got == planted | {(None, 0), (4, 1)}
    assert sum(r.doc_id == 4 for r in found) == 2
    assert all(r.score == 1 and r.end_word - r.first_word == len(dict(items)[r.item_id].split()) for r in found if r.doc_id and 200 <= r.doc_id < 300)
    assert find_contamination(documents([]), benchmark).count() == 0
    assert find_contamination(documents(rows), benchmark.limit(0)).count() == 0


def test_heavily_edited_copies_are_found(spark, documents, prose):
    rng = random.Random(8)
    items = [(i, prose(rng.randint(15, 60))) for i in range(150)]
    hasher, rows, expected = WordHasher(), [], set()
    for i, text in items:
        edited = " ".join(prose(1) if rng.random() < 0.25 else word for word in text.split())
        rows += [(1000 + i, f"{prose(40)} {edited} {prose(40)}"), (2000 + i, text)]
        expected.add((2000 + i, i))
        item = hasher.hashes(text)
        if align(item, hasher.hashes(rows[-2][1]))[0] >= 0.5 * len(item):
            expected.add((1000 + i, i))
    found = find_contamination(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(expected) > 200
    assert {(r.doc_id, r.item_id) for r in found} == expected
