"""Removing passages that an earlier document already holds, byte for byte.

Every string of ``length`` bytes is dealt out by its anchor, the short gram in
it that hashes lowest, so all occurrences of a string meet in one bucket.
Neighbouring strings mostly share their anchor and travel together as one
segment of text.  Segments that equal one of an earlier document in the same
stretch of input are settled on the spot, so a passage that many documents
share is sent once per stretch, not once per document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.staging import Staging
from headway.llm.words import mix, runs_of

ANCHOR = 8
#: Bytes of text that are cut into segments at a time, and for which there is one bucket.
STRETCH = 2_000_000
BUCKET = 4_000_000

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 28) - 1)
_SEGMENT = np.dtype([("doc", "<i8"), ("text_id", "<i8"), ("start", "<i4"), ("strings", "<i4")])


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all strings of ``length`` bytes, by doubling."""
    power, part, span = 1, None, 0
    doubled, size = data.astype(np.uint64) + np.uint64(1), 1
    while True:
        if length & size:
            # part covers the first ``span`` bytes of each string; append ``size`` more
            part = doubled.copy() if part is None else part[: len(doubled) - span] * np.uint64(pow(_BASE, size, 2**64)) + doubled[span:]
            span += size
        if span == length:
            return mix(part[: max(0, len(data) - length + 1)])
        doubled = doubled[: len(doubled) - size] * np.uint64(pow(_BASE, size, 2**64)) + doubled[size:]
        size *= 2


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def cut_segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor hash of each segment of the joined texts that end at ``ends``."""
    if len(data) < length:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    grams = string_hashes(data, ANCHOR)
    placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    anchor = (sliding_least(placed, length - ANCHOR + 1) & _PLACE).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in ends:  # strings across two texts are none
        inside[max(0, end - length + 1) : end] = False
    anchor[~inside] = -1
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    counts = np.diff(np.append(starts, len(anchor)))
    real = anchor[starts] >= 0
    return starts[real], counts[real], grams[anchor[starts[real]]]


def _spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All positions ``start, start + 1, ...`` of each run."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def find_repeats(segments: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """Runs of strings, as segments, that also occur in a document with a smaller id."""
    sizes = segments["strings"].astype(np.int64) + length - 1
    begins = np.cumsum(sizes) - sizes
    hashes = np.concatenate([
        string_hashes(text[begins[some[0]] : begins[some[-1]] + sizes[some[-1]]], length)[
            _spread(begins[some] - begins[some[0]], segments["strings"][some].astype(np.int64))
        ]
        for some in np.array_split(np.arange(len(segments)), min(len(segments), len(text) // 1_000_000 + 1))
    ])  # some segments at a time, as hashing takes many times the memory of the text
    owner = np.repeat(np.arange(len(segments), dtype=np.int32), segments["strings"])
    order = np.argsort(hashes)
    ordered = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    docs = segments["doc"][owner]
    least = np.repeat(np.minimum.reduceat(docs[order], first), np.diff(np.append(first, len(order))))
    repeated = np.zeros(len(hashes), bool)
    repeated[order] = docs[order] > least
    edge = np.concatenate([[True], (repeated[1:] != repeated[:-1]) | (owner[1:] != owner[:-1])])
    starts = np.flatnonzero(edge)
    counts = np.diff(np.append(starts, len(hashes)))
    starts, counts = starts[repeated[starts]], counts[repeated[starts]]
    found = segments[owner[starts]].copy()
    before = np.cumsum(segments["strings"], dtype=np.int64) - segments["strings"]
    found["start"] += (starts - before[owner[starts]]).astype(np.int32)
    found["strings"] = counts
    return found


def _text_id(data: bytes) -> int:
    return zlib.crc32(data) << 32 | len(data) & 0xFFFFFFFF if len(data) else 0


def _signed(values: int) -> int:
    return values - 2**64 if values >= 2**63 else values


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller doc_id.

    Returns doc_id, n_bytes, spans (start and end of each maximal removed run,
    in bytes of the UTF-8 text) and kept (the remaining bytes).  Strings are
    judged on the input, not on what is left, and never cross documents.

    A null text is empty.  Rows that repeat a doc_id are not earlier than one
    another and all lose what smaller ids hold.  A row without doc_id has no
    place in the order: it loses nothing and takes nothing from others.
    """
    staging = Staging(docs.sparkSession, "repeats")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(total / BUCKET))

    def deal(rows: list[tuple[int, bytes]]) -> pa.RecordBatch:
        """The segments of some texts by bucket, packed; those already known to be repeats come without text, in buckets below 0."""
        rows.sort(key=lambda r: r[0])
        data = np.frombuffer(b"".join(t for _, t in rows), np.uint8)
        ends = np.cumsum([len(t) for _, t in rows])
        starts, counts, anchors = cut_segments(data, ends, length)
        row = np.searchsorted(ends, starts, side="right")
        segments = np.zeros(len(starts), _SEGMENT)
        segments["doc"] = np.array([d for d, _ in rows], np.int64)[row]
        segments["text_id"] = np.array([_signed(_text_id(t)) for _, t in rows], np.int64)[row]
        segments["start"] = starts - np.concatenate([[0], ends[:-1]])[row]
        segments["strings"] = counts
        # Equal segments have equal first and last strings, counts and anchors.
        whole = string_hashes(data, length) if len(starts) else np.zeros(0, np.uint64)
        same = mix(whole[starts] + mix(whole[starts + counts - 1] + counts.astype(np.uint64))) if len(starts) else whole
        _, first, which = np.unique(same, return_index=True, return_inverse=True)
        known = segments["doc"] > segments["doc"][first][which] if len(starts) else np.zeros(0, bool)
        bucket = np.where(known, -1 - rows[0][0] % buckets, (mix(anchors) % np.uint64(buckets)).astype(np.int64))
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], np.diff(bucket[order]) != 0])) if len(order) else []
        packer = zstandard.ZstdCompressor(level=3)
        out = []
        for some in np.split(order, edges[1:]) if len(order) else []:
            text = b"" if bucket[some[0]] < 0 else data[_spread(starts[some], counts[some] + length - 1)].tobytes()
            # Neighbours are much alike, so their differences pack well.
            columns = b"".join(np.diff(segments[some][c], prepend=_SEGMENT[c].type(0)).tobytes() for c in _SEGMENT.names)
            out.append((int(bucket[some[0]]), len(some), packer.compress(columns + text)))
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in out], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))], ["bucket", "n", "packed"]
        )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                data = (text.as_py() or "").encode()
                if doc_id is None or len(data) < length:
                    continue
                waiting.append((doc_id, data))
                held += len(data)
                if held >= STRETCH:
                    yield deal(waiting)
                    waiting, held = [], 0
        if waiting:
            yield deal(waiting)

    def unpack(n: int, packed: bytes) -> tuple[np.ndarray, np.ndarray]:
        data, at = zstandard.ZstdDecompressor().decompress(packed), 0
        segments = np.zeros(n, _SEGMENT)
        for name in _SEGMENT.names:
            segments[name] = np.cumsum(np.frombuffer(data, _SEGMENT[name], n, at), dtype=_SEGMENT[name])
            at += n * _SEGMENT[name].itemsize
        return segments, np.frombuffer(data, np.uint8, offset=at)

    def as_rows(found: np.ndarray) -> pa.RecordBatch:
        place = found["start"].astype(np.int64) << 32 | found["strings"].astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(found["doc"]), pa.array(found["text_id"]), pa.array(place)], ["doc_id", "text_id", "place"]
        )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs_of(batches, "bucket"):
            own = table["bucket"].to_numpy()
            for rows in np.split(np.arange(len(own)), np.flatnonzero(np.diff(own)) + 1):
                some = table.slice(rows[0], len(rows))
                parts = [unpack(n, p.as_py()) for n, p in zip(some["n"].to_pylist(), some["packed"])]
                segments, text = (np.concatenate(p) for p in zip(*parts))
                yield as_rows(segments if own[rows[0]] < 0 else find_repeats(segments, text, length))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(data) + 2, np.int64)
                if places.is_valid:
                    place = places.values.to_numpy()
                    start = place >> 32
                    np.add.at(change, start + 1, 1)
                    np.add.at(change, start + (place & 0xFFFFFFFF) + length, -1)
                gone = np.cumsum(change) > 0  # shifted by one, with a kept place at either end
                edges = np.flatnonzero(np.diff(gone.astype(np.int8)))
                sizes.append(len(data))
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                kept.append(data[~gone[1:-1]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"],
            )

    marks = staging.write(
        texts.mapInArrow(cut, "bucket long, n long, packed binary")
        .repartition(max(partitions, buckets // 4), "bucket").sortWithinPartitions("bucket")
        .mapInArrow(compare, "doc_id long, text_id long, place long")
        .groupBy("doc_id", "text_id").agg(F.collect_list("place").alias("places"))
    )
    staging.free_shuffles()
    size = F.octet_length("text").cast("long")
    text_id = F.shiftleft(F.crc32(F.col("text").cast("binary")), 32).bitwiseOR(size)
    return (
        texts.withColumn("text_id", text_id).join(marks, ["doc_id", "text_id"], "left").select("doc_id", "text", "places")
        .mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    )
