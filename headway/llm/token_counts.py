"""Word-piece counts of whole texts by a longest-match automaton.

The greedy longest-match split of a word is found in one pass over its bytes:
a trie of the vocabulary has, for each node, a failure link and the number of
pieces that are complete once the link is taken.  Pieces themselves are never
built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.tokens import CACHE_CHARS, CACHE_ENTRIES


class LongestMatchCounter:
    """Counts the pieces of byte strings over a vocabulary that holds every single byte."""

    def __init__(self, vocabulary: list[bytes]):
        self._child: dict[int, int] = {}  # node * 256 + byte -> node; the root is 0
        complete, order = [False], deque()
        for piece in vocabulary:
            node = 0
            for byte in piece:
                node = self._child.setdefault(node << 8 | byte, len(complete))
                if node == len(complete):
                    complete.append(False)
            complete[node] = bool(piece)
        if any(byte not in self._child or not complete[self._child[byte]] for byte in range(256)):
            raise ValueError("the vocabulary must hold every single byte")
        edges: list[list[tuple[int, int]]] = [[] for _ in complete]
        for key, node in self._child.items():
            edges[key >> 8].append((key & 255, node))
        self._link, self._popped = [0] * len(complete), [0] * len(complete)
        order.append(0)
        while order:
            parent = order.popleft()
            for byte, node in edges[parent]:
                if complete[node]:
                    self._popped[node] = 1  # the whole string is one piece; go on from the root
                else:
                    at, popped = self._link[parent], self._popped[parent]
                    while at << 8 | byte not in self._child:
                        popped += self._popped[at]
                        at = self._link[at]
                    self._link[node], self._popped[node] = self._child[at << 8 | byte], popped
                order.append(node)

    def count(self, data: bytes) -> int:
        child, link, popped = self._child, self._link, self._popped
        node = pieces = 0
        for byte in data:
            while (to := child.get(node << 8 | byte)) is None:
                pieces += popped[node]
                node = link[node]
            node = to
        while node:
            pieces += popped[node]
            node = link[node]
        return pieces


def byte_level_vocabulary(path: str) -> list[bytes]:
    """The pieces of a byte-level ``tokenizers`` file as bytes, special tokens left out.

    Such files write each byte as one visible character: visible Latin-1
    characters stand for themselves, all other bytes for U+0100 onwards.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    byte_of = {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}
    special = {t["content"] for t in content["added_tokens"]}
    return [bytes(byte_of[c] for c in piece) for piece in content["model"]["vocab"] if piece not in special]


@lru_cache(maxsize=1)
def _counter(path: str) -> LongestMatchCounter:
    return LongestMatchCounter(byte_level_vocabulary(path))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Greedy longest-match pieces of every whole text: doc_id, n_words, n_tokens.

    Words are what white space separates; each is split with one space before
    it, as byte-level vocabularies mark word starts.  A null or empty text has
    none; repeated rows are counted each by itself; other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary_path)
        known: dict[str, int] = {}
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch["text"]:
                words = (text.as_py() or "").split()
                if len(known) > CACHE_ENTRIES:
                    known.clear()
                total = 0
                for word in words:
                    pieces = known.get(word)
                    if pieces is None:
                        pieces = counter.count(b" " + word.encode())
                        if len(word) <= CACHE_CHARS:
                            known[word] = pieces
                    total += pieces
                n_words.append(len(words))
                n_tokens.append(total)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
