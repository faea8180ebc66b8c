"""Near-duplicate documents: a Jaccard join on word n-grams by chosen paths.

Every text is a set of five-word shingles, kept as a fixed-size min-hash
sketch whose (coordinate, value) pairs are the tokens that similar sets share.
Sets are split recursively: each bucket samples some coordinates and deals its
sets by their values there, until buckets are small enough to compare
directly.  Independent runs repeat until a similar pair meets with the target
probability.  Sketches only find candidates; every candidate group is then
compared by its full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.idfilter import rows_maybe_in
from headway.llm.staging import Staging
from headway.llm.words import WordHasher, mix, ngrams, runs_of

#: Coordinates of a sketch, which keeps one byte of each.
COORDINATES = 128
#: Children that a bucket has on average.
BRANCHES = 1.25
#: Sketches that agree in this share are candidates.  Sets of similarity 0.8 agree in 0.8 +- 0.035.
LINK = 0.5
#: A set this close to a bucket's pivot needs no comparison of its own: whatever is
#: similar to it agrees with the pivot in over ``LINK`` too (disagreement is a metric).
SETTLED = 0.85

_rng = np.random.default_rng(11)
_FACTORS = _rng.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, COORDINATES, dtype=np.uint64)


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of a text's n-word shingles; a shorter text is one shingle, none if it has no words."""
    if 0 < len(words) < n:
        return ngrams(words, len(words)) ^ np.uint64(len(words))
    return np.unique(ngrams(words, n))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Min-hash values (32 bits) of a set."""
    least = np.full(COORDINATES, 2**32 - 1, np.uint64)
    for start in range(0, len(shingles), 2048):
        some = (shingles[start : start + 2048, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        least = np.minimum(least, some.min(0))
    return least


def set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _chosen(path: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and child paths of sets whose buckets (``path``) sample their next coordinates."""
    coordinate = np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)
    dice = mix(path[:, None] ^ coordinate)
    row, at = np.nonzero(dice < np.uint64(int(BRANCHES / COORDINATES * 2**64)))
    return row, mix(dice[row, at] + values[row, at])


def runs_for(recall: float, similarity: float, depth: int = 3) -> int:
    """Runs after which a pair of the given similarity has met, ``depth`` splits down, with probability ``recall``."""
    meets = 1.0
    for _ in range(depth):
        meets = 1 - math.exp(-BRANCHES * similarity * meets)
    return math.ceil(math.log(1 - recall) / math.log(1 - meets))


def link_in_buckets(path: np.ndarray, ids: np.ndarray, ties: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate links that connect similar sets within buckets (rows sorted by ``path``), all buckets at once.

    In each turn every bucket's first set is compared with the rest of the
    bucket; then it leaves, with all that are settled by it.  Sets of equal
    ``ties`` are connected already: a link between them would tell nothing
    new, and a bucket where all ties are equal is done.  So a group of n
    similar sets gives n - 1 links, not one for each pair.
    """
    left, right = [ids[:0]], [ids[:0]]
    while len(path):
        first = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]]))
        group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(path))))
        open_ = (np.minimum.reduceat(ties, first) != np.maximum.reduceat(ties, first))[group]
        if not open_.all():
            path, ids, ties, sketches = path[open_], ids[open_], ties[open_], sketches[open_]
            continue
        pivot = first[group]
        agree = np.zeros(len(path))
        for some in np.array_split(np.arange(len(path)), len(path) // 65536 + 1):
            agree[some] = (sketches[some] == sketches[pivot[some]]).mean(1)
        linked = agree >= LINK
        fresh = linked & (ties != ties[pivot])
        left.append(ids[fresh])
        right.append(ids[pivot[fresh]])
        least = np.minimum.reduceat(np.where(linked, ties, np.iinfo(np.int64).max), first)
        ties = np.where(linked, least[group], ties)
        stay = agree < SETTLED
        path, ids, ties, sketches = path[stay], ids[stay], ties[stay], sketches[stay]
    return np.concatenate(left), np.concatenate(right)


def _describe(docs: DataFrame, n: int, runs: int) -> DataFrame:
    """Each document's set: id, size, sketch, and the buckets of the first split of every run."""
    roots = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            ids, sketches, paths = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(hasher.hashes(text.as_py() or ""), n)
                values = sketch(shingles)
                ids.append(set_id(shingles))
                sketches.append(values.astype(np.uint8).tobytes())
                paths.append(_chosen(roots, np.broadcast_to(values, (runs, COORDINATES)))[1].astype(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.int64()), pa.array(sketches, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "set_id", "sketch", "paths"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, "doc_id long, set_id long, sketch binary, paths array<long>"
    )


def _values(table: pa.Table, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), np.uint8).reshape(-1, COORDINATES)


def _candidates(sets: DataFrame, bucket_limit: int, staging: Staging) -> DataFrame:
    """Edges (a, b) that connect sets whose sketches agree, found bucket by bucket.

    Each set goes down the buckets with its ``tie``: itself at first, then the
    tie of a pivot that it was linked to.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "path"):
            a, b = link_in_buckets(*(table[c].to_numpy() for c in ("path", "set_id", "tie")), _values(table, "sketch"))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare sets of a large bucket with its pivot; those not settled by it go on to child buckets.

        Rows without ``path`` are links (a, b), others a set ``a`` with its tie ``b``.
        """
        for batch in batches:
            ids, ties, pivots, pivot_ties = (batch[c].to_numpy() for c in ("set_id", "tie", "pivot", "pivot_tie"))
            own, theirs = _values(batch, "sketch"), _values(batch, "pivot_sketch")
            agree = (own == theirs).mean(1)
            linked, rest = agree >= LINK, np.flatnonzero(agree < SETTLED)
            fresh, ties = linked & (ties != pivot_ties), np.where(linked, pivot_ties, ties)
            row, child = _chosen(batch["path"].to_numpy().view(np.uint64)[rest], own[rest].astype(np.uint64))
            links = int(fresh.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.zeros(links, np.int64), child.view(np.int64)]), mask=np.arange(links + len(row)) < links),
                    pa.array(np.concatenate([ids[fresh], ids[rest[row]]])),
                    pa.array(np.concatenate([pivots[fresh], ties[rest[row]]])),
                ],
                ["path", "a", "b"],
            )

    sketches = sets.select("set_id", "sketch")
    edges, level = None, sets.select(F.explode("paths").alias("path"), "set_id", F.col("set_id").alias("tie"))
    while True:
        level = staging.write(level)
        sizes = staging.write(
            level.groupBy("path")
            .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("set_id", "tie")).alias("first"), F.min("tie").alias("low"), F.max("tie").alias("high"))
            .where("low < high")
            .select("path", "n", F.col("first.set_id").alias("pivot"), F.col("first.tie").alias("pivot_tie"))
        )
        together = level.join(sizes.where(F.col("n") <= bucket_limit).select("path"), "path").join(sketches, "set_id")
        found = staging.write(
            together.repartition("path").sortWithinPartitions("path", "set_id").select("path", "set_id", "tie", "sketch")
            .mapInArrow(compare, "a long, b long").distinct()
        )
        edges = found if edges is None else edges.union(found)
        large = sizes.where(F.col("n") > bucket_limit)
        if large.isEmpty():
            return edges
        pivots = large.join(sketches.withColumnsRenamed({"set_id": "pivot", "sketch": "pivot_sketch"}), "pivot")
        went = staging.write(
            level.join(pivots, "path").join(sketches, "set_id")
            .select("path", "set_id", "tie", "sketch", "pivot", "pivot_tie", "pivot_sketch")
            .mapInArrow(split, "path long, a long, b long")
        )
        edges = edges.union(went.where("path is null").select("a", "b"))
        level = went.where("path is not null").select("path", F.col("a").alias("set_id"), F.col("b").alias("tie"))


def compare_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sorted distinct sets reach the Jaccard ``similarity`` (a symmetric boolean matrix)."""
    sizes = np.array([len(s) for s in sets], np.float64)
    tokens, which, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(int))
    shared = seen[which] > 1
    column = (np.cumsum(seen > 1) - 1)[which[shared]]
    owner, order = owner[shared], np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), width), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        common += held @ held.T
    similar = common >= similarity * (sizes[:, None] + sizes - common) - 1e-6
    np.fill_diagonal(similar, False)
    return similar


def _verify(members: DataFrame, docs: DataFrame, n: int, similarity: float) -> DataFrame:
    """Compare candidate groups by their full sets: per set and unit of work, its links and the least set it hangs with."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = [shingle_set(hasher.hashes(t.as_py() or ""), n) for t in batch["text"]]
            # A doc_id that several texts share brings along texts of other sets; they have rows of their own.
            own = np.array([set_id(s) for s in sets], np.int64) == batch["set_id"].to_numpy()
            out = pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("root", "parts", "part", "set_id", "copies")), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["root", "parts", "part", "set_id", "copies", "shingles"],
            )
            yield out.filter(pa.array(own))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "unit"):
            units = table["unit"].to_numpy()
            for rows in np.split(np.arange(len(units)), np.flatnonzero(units[1:] != units[:-1]) + 1):
                _, first = np.unique(table["set_id"].to_numpy()[rows], return_index=True)
                some = table.take(pa.array(rows[first]))
                ids, copies, part = (some[c].to_numpy() for c in ("set_id", "copies", "part"))
                similar = compare_sets([np.frombuffer(s, np.uint64) for s in some["shingles"].to_pylist()], similarity)
                if len(set(part.tolist())) > 1:  # pairs within one part belong to that part's own unit
                    counted = similar & (part[:, None] != part)
                elif some["cross"][0].as_py():
                    continue
                else:
                    counted = similar
                root = ids.copy()
                while True:
                    least = np.minimum(root, np.where(similar, root, np.iinfo(np.int64).max).min(1))
                    if (least == root).all():
                        break
                    root = least
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(counted @ copies), pa.array(root), some["parts"].combine_chunks()],
                    ["set_id", "links", "least", "parts"],
                )

    parts = F.col("parts")
    low, high = F.least("part", "other"), F.greatest("part", "other")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return (
        rows_maybe_in(texts, members, "doc_id")
        .join(members, "doc_id")
        .select("root", "parts", "part", "set_id", "copies", "text")
        .mapInArrow(shingles, "root long, parts long, part long, set_id long, copies long, shingles binary")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumn("cross", F.col("part") != F.col("other"))
        .withColumn("unit", F.xxhash64("root", low, high))
        .drop("other", "root")
        .repartition("unit").sortWithinPartitions("unit")
        .mapInArrow(compare, "set_id long, links long, least long, parts long")
    )


def near_duplicates(
    docs: DataFrame, similarity: float = 0.8, n: int = 5, recall: float = 0.999, bucket_limit: int = 1000, part_size: int = 1000
) -> DataFrame:
    """Class and number of links of every document, linked when their shingle sets reach ``similarity``.

    Returns one row per row of ``docs``: doc_id, class_id (the smallest
    doc_id among documents that links connect) and n_links (documents that
    this one is similar to, copies included, each counted).  Texts with equal
    shingle sets are copies and are compared once.  Candidate groups above
    ``part_size`` sets are compared part against part in separate tasks.

    Null and empty texts are copies of one another.  Rows that repeat a doc_id
    count as documents of their own.  A row without doc_id is seen only as a
    copy, and has a null class if no copy has an id.  An empty table gives no
    rows.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    described = staging.write(_describe(docs, n, runs_for(recall, similarity)))
    copies = staging.write(
        described.groupBy("set_id").agg(
            F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("sketch", "paths")).alias("set"),
        ).select("set_id", "first_doc", "copies", "set.*")
    )
    candidates = connected_components(_candidates(copies, bucket_limit, staging), staging)
    groups = candidates.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / part_size).alias("parts"))
    members = staging.write(
        candidates.join(groups, "root").withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
        .join(copies.select(F.col("set_id").alias("node"), F.col("first_doc").alias("doc_id"), "copies"), "node")
        .withColumnRenamed("node", "set_id")
    )
    staging.drop_all_but(described, copies, members)
    compared = staging.write(_verify(members, docs, n, similarity))
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"), F.min("least").alias("least"))
    across = connected_components(compared.where("parts > 1").select(F.col("set_id").alias("a"), F.col("least").alias("b")), staging)
    classes = (
        copies.select("set_id", "first_doc", "copies")
        .join(links, "set_id", "left").join(across.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("class", F.coalesce("root", "least", "set_id"))
    )
    named = classes.groupBy("class").agg(F.min("first_doc").alias("class_id"))
    linked = classes.join(named, "class").select("set_id", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    result = staging.write(described.select("doc_id", "set_id").join(linked, "set_id").select("doc_id", "class_id", "n_links"))
    staging.drop_all_but(result)
    return result
