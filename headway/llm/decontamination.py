"""Finding benchmark items in training documents, edited copies included.

Every three words in a row of a test item are a seed, so a copy is found by any
three words that its edits left together.  Passages around seeds are aligned
with the item, word by word (Smith-Waterman), so a copy with words changed,
dropped or added still scores by the share of the item that it holds.  Only
passages that lack too many of the item's words to reach the wanted share are
passed over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import WordHasher, ngrams

#: Words of a seed.
SEED_WORDS = 3
#: Items whose seeds and words travel to the executors at once, and the words they may have together.
BLOCK_WORDS = 1_000_000

MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: score, and where it begins and ends in the passage."""
    n = len(passage)
    slope = -GAP * np.arange(n + 1)
    score, begin = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        fresh, start = np.zeros(n + 1), np.arange(n + 1)
        diagonal = score[:-1] + np.where(passage == word, MATCH, MISMATCH)
        above = score + GAP
        use = diagonal > np.maximum(above[1:], 0)
        fresh[1:] = np.where(use, diagonal, np.maximum(above[1:], 0))
        start[1:] = np.where(use, begin[:-1], np.where(above[1:] > 0, begin[1:], start[1:]))
        # A gap in the item carries a score to the right; the best source is a running maximum.
        lifted = fresh + slope
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, np.arange(n + 1), 0))
        carried = top - slope
        start = np.where(carried > fresh, start[source], start)
        score, begin = np.maximum(carried, fresh), start
        at = int(score.argmax())
        if score[at] > best[0]:
            best = (float(score[at]), int(begin[at]), at)
    return best


class TextWords:
    """The words of a text, sorted to tell whether a passage holds a word."""

    def __init__(self, words: np.ndarray):
        self.known, code = np.unique(words, return_inverse=True)
        self.width = len(words) + 1
        self.places = np.sort(code * self.width + np.arange(len(words)))

    def holds(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word stands at ``low`` or later, before ``high``."""
        code = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        held = np.flatnonzero(self.known[code] == words)
        base = code[held] * self.width
        following = np.searchsorted(self.places, base + low[held])
        out = np.zeros(len(words), bool)
        out[held] = np.append(self.places, np.iinfo(np.int64).max)[following] < base + high[held]
        return out


class Items:
    """A block of test items with their seeds, sorted for lookup."""

    def __init__(self, item_ids: list[int], words: list[np.ndarray]):
        self.item_ids, self.words = item_ids, words
        self.lengths = np.array([len(w) for w in words])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.every_word = np.concatenate(words)
        grams = [ngrams(w, SEED_WORDS) for w in words]
        seeds = np.concatenate(grams)
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.owner = np.repeat(np.arange(len(words)), [len(g) for g in grams])[order]
        self.place = np.concatenate([np.arange(len(g)) for g in grams])[order]
        #: Words of the items that own the seeds before each seed.
        self.effort = np.concatenate([[0], np.cumsum(self.lengths[self.owner])])
        self._maybe = np.zeros(1 << 20, bool)
        self._maybe[self.seeds >> np.uint64(44)] = True

    def found(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``grams`` of seeds, and the first place in ``seeds`` of each."""
        at = np.flatnonzero(self._maybe[grams >> np.uint64(44)])
        first = np.searchsorted(self.seeds, grams[at])
        held = first < len(self.seeds)
        held[held] = self.seeds[first[held]] == grams[at][held]
        return at[held], first[held]

    def passages(self, at: np.ndarray, first: np.ndarray, last: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items and the passages (begin, end) of a text of ``size`` words where seeds suggest them.

        Seeds that suggest nearby places for the item share one passage.
        """
        hit = np.repeat(np.arange(len(at)), last - first)
        entry = np.arange(len(hit)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[hit]
        owner, shift = self.owner[entry], at[hit] - self.place[entry]
        order = np.lexsort((shift, owner))
        owner, shift = owner[order], shift[order]
        slack = self.lengths[owner] // 2 + 2
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(owner) > 0) | (np.diff(shift) > slack[1:])]))
        ends = np.append(begins[1:], len(owner)) - 1
        low = np.maximum(shift[begins] - slack[begins], 0)
        return owner[begins], low, np.minimum(shift[ends] + (self.lengths[owner] + slack)[ends], size)

    def most(self, item: np.ndarray, low: np.ndarray, high: np.ndarray, text: TextWords) -> np.ndarray:
        """Scores that alignments of items with passages cannot exceed: item words that a passage lacks cannot match."""
        lengths = self.lengths[item]
        begins = np.cumsum(lengths) - lengths
        of = np.repeat(np.arange(len(item)), lengths)
        words = self.every_word[np.arange(len(of)) + (self.begins[item] - begins)[of]]
        gain = np.where(text.holds(words, low[of], high[of]), MATCH, max(MISMATCH, GAP))
        # The best run of item words: the total up to each word less the least total before it, passage by passage.
        total, apart = np.cumsum(gain), of * (2 * MATCH * lengths.max())
        least = np.minimum.accumulate(total - gain - apart) + apart
        return np.maximum.reduceat(total - least, begins)

    def matches(self, words: np.ndarray, min_share: float) -> Iterator[tuple[int, float, int, int]]:
        """Item number, share of the item held, and the words where it lies, for each item held to ``min_share``."""
        at, first = self.found(ngrams(words, SEED_WORDS))
        if not len(at):
            return
        last = np.searchsorted(self.seeds, self.seeds[first], side="right")
        text, best = TextWords(words), {}
        # Phrases that many items share suggest many passages, so these are looked at in portions.
        portion = np.cumsum(self.effort[last] - self.effort[first]) // BLOCK_WORDS
        for some in np.split(np.arange(len(at)), np.flatnonzero(np.diff(portion)) + 1):
            item, low, high = self.passages(at[some], first[some], last[some], len(words))
            likely = self.most(item, low, high, text) / (MATCH * self.lengths[item]) >= min_share
            for i, a, b in zip(item[likely].tolist(), low[likely].tolist(), high[likely].tolist()):
                score, begin, end = align(self.words[i], words[a:b])
                best[i] = max(best.get(i, (0.0, 0, 0)), (score, a + begin, a + end))
        for i, (score, begin, end) in sorted(best.items()):
            if score / (MATCH * len(self.words[i])) >= min_share:
                yield i, score / (MATCH * len(self.words[i])), begin, end


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark in blocks of bounded size, streamed from the cluster."""
    hasher = WordHasher()
    ids: list[int] = []
    words: list[np.ndarray] = []
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    for item_id, text in rows.distinct().orderBy("item_id", "text").toLocalIterator():
        own = hasher.hashes(text)
        if len(own) < SEED_WORDS:
            continue
        if ids and sum(map(len, words)) + len(own) > BLOCK_WORDS:
            yield Items(ids, words)
            ids, words = [], []
        ids.append(item_id)
        words.append(own)
    if ids:
        yield Items(ids, words)


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Documents that hold at least ``min_share`` of a test item, in words aligned in order.

    Returns doc_id, item_id, score (1 for a full copy; changed, dropped and
    added words lower it), first_word and end_word (the passage, counted in
    the document's words).  One row per document row and item.  Null and empty
    texts, and items under three words, match nothing.

    The benchmark is handled in blocks of at most a million words, each
    block small enough to be sent to every task; each takes one scan of the
    documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, score double, first_word long, end_word long"
    found = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        sent = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            hasher, block = WordHasher(), sent.value
            for batch in batches:
                rows = [
                    (doc_id, block.item_ids[item], share, begin, end)
                    for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                    for item, share, begin, end in block.matches(hasher.hashes(text.as_py() or ""), min_share)
                ]
                yield pa.RecordBatch.from_pandas(
                    pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "end_word"]).astype({"score": float}),
                    schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("first_word", pa.int64()), ("end_word", pa.int64())]),
                )

        found = found.union(texts.mapInArrow(search, schema))
    return found
