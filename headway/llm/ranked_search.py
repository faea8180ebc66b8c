"""Ranked lexical search: the best documents of every item by their shared terms.

Tasks keep their documents as a tree of term vectors.  A vector holds only
terms that some item asks for, rarest first, so documents that start with the
same terms share a path.  Each branch knows the highest term frequencies and
the shortest document below it, which bound the score of all its documents:
an item's search goes depth first into the most promising branches and leaves
out those that cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.staging import Staging

#: Documents that a branch is not split below.
LEAF_DOCUMENTS = 24
#: Splits on one path, after which documents are only dealt into leaves.
MOST_SPLITS = 200
#: Terms after which a tree gets no more documents.
TREE_TERMS = 4_000_000

#: ASCII letters and digits and all other characters stay, A-Z in lower case; the rest separates terms.
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of characters beyond ASCII."""
    return (text or b"").translate(_TERM_BYTES).split()


def frequency_value(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term's weight is multiplied by: grows with its frequency, falls with the document's length measure."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


@dataclass
class Branch:
    """Branches, or documents, with their terms one after another; ``values`` are the most that each term can count."""

    terms: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    below: list[Branch] | None
    first: int


def _maxima(terms: np.ndarray, tf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    starts = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
    return terms[starts], np.maximum.reduceat(tf[order], starts)


def plant(terms: np.ndarray, tf: np.ndarray, starts: np.ndarray, m: np.ndarray) -> Branch:
    """The tree of documents that are sorted by their terms; document i has those from ``starts[i]`` on."""
    ends = np.append(starts[1:], len(terms))

    def leaf(a: int, b: int):
        own = slice(starts[a], ends[b - 1])
        exact = frequency_value(tf[own], np.repeat(m[a:b], ends[a:b] - starts[a:b]))
        return Branch(terms[own], exact, starts[a:b] - starts[a], None, a), *_maxima(terms[own], tf[own]), m[a:b].min()

    def grow(a: int, b: int, depth: int, splits: int):
        if b - a <= LEAF_DOCUMENTS:
            return leaf(a, b)
        while True:
            at = starts[a:b] + depth
            here = np.where(at < ends[a:b], terms[np.minimum(at, len(terms) - 1)], -1)
            if here[0] != here[-1] or here[0] == -1:
                break
            depth += 1
        if here[0] == here[-1] or splits == MOST_SPLITS:
            cuts, whole = np.arange(0, b - a, LEAF_DOCUMENTS), True
        else:
            cuts, whole = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]])), False
        parts, low = [], a
        for start, end in zip((a + cuts).tolist(), [*(a + cuts[1:]).tolist(), b]):
            # Small neighbouring branches share a leaf.
            if end - low > LEAF_DOCUMENTS:
                if start > low:
                    parts.append(leaf(low, start))
                low = start
                if end - start > LEAF_DOCUMENTS:
                    parts.append(grow(start, end, depth + 1, splits + 1))
                    low = end
        if low < b:
            parts.append(leaf(low, b))
        if len(parts) == 1 and not whole:
            return parts[0]
        below, below_terms, below_tf, below_m = zip(*parts)
        sizes = np.array([len(t) for t in below_terms])
        all_terms, all_tf = np.concatenate(below_terms), np.concatenate(below_tf)
        most = frequency_value(all_tf, np.repeat(below_m, sizes))
        return Branch(all_terms, most, np.cumsum(sizes) - sizes, list(below), 0), *_maxima(all_terms, all_tf), min(below_m)

    return grow(0, len(starts), 0, 0)[0]


class Best:
    """An item's ``k`` best documents so far: highest score first, then smallest id."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
        order = np.lexsort([ids, -scores])[: self.k]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


def search(tree: Branch, ids: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Add an item's best documents of a tree; ``weights`` has the item's weight of every term.  Returns the branches seen."""
    waiting, seen = [(np.iinfo(np.int64).max, tree)], 0
    while waiting:
        bound, branch = waiting.pop()
        if bound < best.least:
            continue
        seen += 1
        scores = np.add.reduceat(weights[branch.terms] * branch.values, branch.starts)
        if branch.below is None:
            best.add(scores, ids[branch.first : branch.first + len(scores)])
        else:
            worth = np.flatnonzero(scores >= best.least)
            worth = worth[np.argsort(scores[worth], kind="stable")]
            waiting += [(int(scores[i]), branch.below[i]) for i in worth.tolist()]
    return seen


#: Stands for a missing doc_id among equal scores: such documents come last.
_NO_ID = np.iinfo(np.int64).max


def _vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's number of terms, and how often it holds each term of the vocabulary."""

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            lengths, terms, tf = [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                found = terms_of(text)
                lengths.append(len(found))
                held, times = np.unique(np.array([t for t in map(number, found) if t is not None], np.int32), return_counts=True)
                terms.append(held)
                tf.append(times.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), *(pa.array(x, pa.list_(pa.int32())) for x in (terms, tf))],
                ["doc_id", "n", "terms", "tf"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(restrict, "doc_id long, n long, terms array<int>, tf array<int>")


def _search_all(vectors: DataFrame, items: list[tuple[int | None, np.ndarray]], size: int, k: int, tree_documents: int) -> DataFrame:
    """The ``k`` best documents of each item in every task (item_id, doc_id, score)."""
    documents, length = vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    frequency = np.zeros(size, np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the vocabulary
        frequency[term] = n
    by_rarity = np.argsort(frequency, kind="stable")
    place = np.empty(size, np.int64)
    place[by_rarity] = np.arange(size)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency[by_rarity].tolist()], np.int64)
    wanted = [np.sort(place[terms]) for _, terms in items]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in items]
        vectors: list[tuple[bytes, int, int, np.ndarray, np.ndarray]] = []

        def search_tree() -> None:
            vectors.sort(key=lambda v: v[:2])
            sizes = np.array([len(v[3]) for v in vectors])
            m = 50 + 50 * np.array([v[2] for v in vectors], np.int64) * documents // length
            tree = plant(np.concatenate([v[3] for v in vectors]), np.concatenate([v[4] for v in vectors]), np.cumsum(sizes) - sizes, m)
            ids = np.array([v[1] for v in vectors], np.int64)
            own = np.zeros(size, np.int64)
            for terms, found in zip(wanted, best):
                own[terms] = weights[terms]
                search(tree, ids, own, found)
                own[terms] = 0
            vectors.clear()

        held = 0
        for batch in batches:
            for doc_id, n, terms, tf in zip(*(batch[c] for c in ("doc_id", "n", "terms", "tf"))):
                ranks, times = place[terms.values.to_numpy()], tf.values.to_numpy().astype(np.int64)
                order = np.argsort(ranks)
                ranks = ranks[order]
                vectors.append((ranks.astype(">u4").tobytes(), doc_id.as_py() if doc_id.is_valid else _NO_ID, n.as_py(), ranks, times[order]))
                held += len(ranks)
                if len(vectors) == tree_documents or held >= TREE_TERMS:
                    search_tree()
                    held = 0
        if vectors:
            search_tree()
        sizes = [len(b.ids) for b in best]
        ids = np.concatenate([b.ids for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array([item for (item, _), n in zip(items, sizes) for _ in range(n)], pa.int64()),
             pa.array(ids, mask=ids == _NO_ID), pa.array(np.concatenate([b.scores for b in best]))],
            ["item_id", "doc_id", "score"],
        )

    return vectors.where(F.size("terms") > 0).mapInArrow(find, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame, characters: int) -> Iterator[list[tuple[int | None, set[bytes]]]]:
    """Items with their terms, in blocks that hold about this many characters at most."""
    block, held = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator():
        if block and block[-1][0] == item_id:
            block[-1][1].update(terms_of((text or "").encode()))
        else:
            if held > characters:
                yield block
                block, held = [], 0
            block.append((item_id, set(terms_of((text or "").encode()))))
        held += len(text or "")
    if block:
        yield block


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = 50, block_characters: int = 4_000_000, tree_documents: int = 20_000
) -> DataFrame:
    """The ``k`` documents of highest score for each item, with a score above 0 (fewer if there are fewer).

    A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))`` for N documents
    with terms, df of them holding this one.  It counts by the term's frequency
    in a document, damped for documents longer than the average; an item's
    terms count once each.  All counts cover all documents.

    Items go to the tasks in blocks of about ``block_characters``, each of
    which costs a pass over all texts; tasks hold one tree of at most
    ``tree_documents`` at a time and send on ``k`` documents an item.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by
    ascending doc_id, missing ones last.  Rows that share an item_id, or have
    none, are one item.  Items and texts that are null, empty or without terms
    match nothing; repeated documents are ranked each by itself; an empty
    table on either side gives no rows.
    """
    spark = docs.sparkSession
    staging = Staging(spark, "ranked-search")
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(items, block_characters):
        vocabulary: dict[bytes, int] = {}
        numbered = [(item, np.array([vocabulary.setdefault(t, len(vocabulary)) for t in sorted(terms)], np.int64)) for item, terms in block if terms]
        if not numbered:
            continue
        vectors = staging.write(_vectors(docs, vocabulary))
        found = _search_all(vectors, numbered, len(vocabulary), k, tree_documents)
        # In two steps, so that the findings of very many tasks do not meet in one.
        some = Window.partitionBy("item_id", F.pmod(F.xxhash64("doc_id"), F.lit(64))).orderBy(*order)
        found = found.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k)
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= k)
        ranked = ranked.union(staging.write(found.select("item_id", "rank", "doc_id", "score")))
        staging.drop(vectors)
    return ranked
