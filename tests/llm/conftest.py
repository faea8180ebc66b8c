"""Small document tables with the oddities that real ones have."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string, _line string, copies string"


@pytest.fixture
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with further columns whose names operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, t, None, "s", None, "x", "y", "z") for i, t in rows], DOCS)

    return make


@pytest.fixture
def prose():
    """Random prose over a small vocabulary, made up for the tests."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(400)]

    def make(words: int) -> str:
        return " ".join(rng.choices(vocabulary, k=words))

    return make
