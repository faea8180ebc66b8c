"""Packing tokenized documents into fixed-length training sequences by first-fit decreasing."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.staging import Staging
from headway.llm.tokens import cached_tokenizer

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item: longest first, each into the first bin with room.

    A tournament tree over the bins holds the most room below each node, so
    the first bin with room is found by one descent.
    """
    n = len(lengths)
    leaves = 1 << max(0, (n - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Token pieces of every document: full sequences from its start, then the rest."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = cached_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 1, group_pieces: int = 20_000
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each document's ids end with ``end_id``; documents longer than a sequence
    are cut.  The pieces are dealt at random into groups of about
    ``group_pieces`` and each group is packed on its own by
    :func:`first_fit_decreasing`, so no task grows with the corpus and the
    padding stays that of a large group.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and
    offset, one row per piece.  A null text is empty and gives the end id
    alone; repeated rows are packed each by itself; other columns are ignored;
    an empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "packing")
    pieces = staging.write(cut_into_pieces(docs, tokenizer_path, capacity, end_id))
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    # The written rows keep their order, so a task that runs again deals them out as before.
    dealt = pieces.withColumn("pack_group", F.floor(F.rand(seed=7) * groups))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins, offsets = first_fit_decreasing(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows.pop("pack_group").to_numpy(np.int64) * 2**32 + bins
        rows["offset"] = offsets
        return rows

    return dealt.groupBy("pack_group").applyInPandas(pack, f"{PIECES}, sequence_id long, offset long")
