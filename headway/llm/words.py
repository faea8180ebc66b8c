"""Hashed words, word n-grams and grouped rows for the operators that compare texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_digest

from headway.llm.tokens import CACHE_CHARS, CACHE_ENTRIES

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class WordHasher:
    """64-bit hashes of a text's words: lower-case letters and digits of each space-separated string."""

    def __init__(self):
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _hash(string: str) -> bytes:
        word = string.lower()
        if not word.isalnum():
            word = "".join(filter(str.isalnum, word))
        return xxh3_64_digest(word.encode()) if word else b""

    def hashes(self, text: str) -> np.ndarray:
        known = self._known
        if len(known) > CACHE_ENTRIES:
            known.clear()
        strings = text.split()
        new = [s for s in set(strings) if s not in known]
        known.update(zip(new, map(self._hash, new)))
        found = np.frombuffer(b"".join(map(known.__getitem__, strings)), "<u8")
        for string in new:
            if len(string) > CACHE_CHARS:
                del known[string]
        return found


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words, in order."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * _MULTIPLY + words[i : i + count]
    return mix(total)


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``key``; a group never straddles two tables."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))  # where the batch's last group begins
        if waiting and waiting[-1][key][-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        if last:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
