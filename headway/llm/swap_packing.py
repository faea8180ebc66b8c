"""Packing whole documents into as few training sequences as possible, by swapping between underfull ones."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.packing import cut_into_pieces
from headway.llm.staging import Staging

PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, each into the fullest bin with room for it."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the room left in them
    held = 0  # bit r is set while some bin has room r
    bins = np.zeros(len(lengths), np.int64)
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        fitting = held >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                held ^= 1 << room
        else:
            room, at, opened = capacity, opened, opened + 1
        bins[item] = at
        if room > size:
            with_room[room - size].append(at)
            held |= 1 << (room - size)
    return bins


def swap_until_empty(lengths: np.ndarray, bins: np.ndarray, capacity: int, patience: int = 50) -> np.ndarray:
    """Better bins for the items: exchanges between underfull bins that raise the sum of squared fills.

    The least full bin gives one item, or two, to another bin for nothing or
    for one smaller item.  Of all such exchanges the one that raises the sum
    of squares most is made, so bins fill up while the giver runs empty and
    falls away.  A giver that finds no exchange is left as it is.  The search
    ends when the room left is less than one bin, as no packing has fewer bins
    then, or when ``patience`` givers in a row could not be emptied.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths, int(bins.max(initial=-1)) + 1).astype(np.int64)
    given_up = np.zeros(len(fill), bool)
    stuck = 0
    while stuck < patience:
        open_ = (fill > 0) & (fill < capacity)
        if (capacity - fill[open_]).sum() < capacity or given_up[open_].all():
            break
        giver = int(np.argmin(np.where(open_ & ~given_up, fill, capacity + 1)))
        while fill[giver]:
            own = np.flatnonzero(bins == giver)
            one, two = np.triu_indices(len(own))  # equal indices stand for a single item
            given = np.where(one == two, lengths[own[one]], lengths[own[one]] + lengths[own[two]])
            order = np.argsort(given, kind="stable")
            # A taker may return one of its items, or nothing (-1).
            open_[giver] = False
            others, items = np.flatnonzero(open_), np.flatnonzero(open_[bins])
            back = np.concatenate([items, np.full(len(others), -1)])
            size = np.concatenate([lengths[items], np.zeros(len(others), np.int64)])
            taker = np.concatenate([bins[items], others])
            best = np.searchsorted(given[order], size + capacity - fill[taker], "right") - 1
            gain = np.where(best >= 0, given[order[best]] - size, 0)
            raised = np.where(gain > 0, gain * (fill[taker] + gain - fill[giver]), 0)
            at = int(np.argmax(raised)) if len(raised) else -1
            if at < 0 or raised[at] <= 0:
                given_up[giver] = True
                stuck += 1
                break
            pair, to = order[best[at]], taker[at]
            bins[own[[one[pair], two[pair]]]] = to
            if back[at] >= 0:
                bins[back[at]] = giver
            fill[to] += gain[at]
            fill[giver] -= gain[at]
            open_[to] = fill[to] < capacity
        else:
            stuck = 0
    return bins


def _offsets(rows: pd.DataFrame) -> pd.Series:
    """Place of each row in its sequence, gapless from 0."""
    return rows.groupby("sequence_id")["length"].cumsum() - rows["length"]


def pack_whole_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, first_group: int = 5_000, search_group: int = 20_000
) -> DataFrame:
    """Pack all documents, whole where they fit, into as few sequences of at most ``capacity`` tokens as possible.

    Each document's ids end with ``end_id``; only documents longer than a
    sequence are cut, into full ones and a rest.  The pieces are dealt at
    random into groups of about ``first_group``, each packed by best fit.
    Then the sequences with room left, from all groups, meet in groups of about
    ``search_group`` pieces, where :func:`swap_until_empty` fills and empties
    them; full sequences never move again.  No task grows with the corpus.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    one row per piece.  A null text is empty and gives the end id alone;
    repeated rows are packed each by itself; other columns are ignored; an
    empty table gives no rows.
    """
    staging = Staging(docs.sparkSession, "swap-packing")
    pieces = staging.write(cut_into_pieces(docs, tokenizer_path, capacity, end_id).drop("doc_tokens"))
    groups = max(1, math.ceil(pieces.count() / first_group))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins = best_fit(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows.pop("pack_group").to_numpy(np.int64) * 2**32 + bins
        rows["piece"] = rows["start"] // capacity
        rows["offset"] = _offsets(rows)
        rows["underfull"] = np.bincount(bins, rows["length"])[bins] < capacity
        return rows

    def swap(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["sequence_id", "offset"])
        names, bins = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
        rows["sequence_id"] = names[swap_until_empty(rows["length"].to_numpy(), bins, capacity)]
        rows["offset"] = _offsets(rows)
        return rows

    # The written rows keep their order, so a task that runs again deals them out as before.
    dealt = pieces.withColumn("pack_group", F.floor(F.rand(seed=11) * groups))
    packed = staging.write(dealt.groupBy("pack_group").applyInPandas(pack, f"{PLACED}, underfull boolean"))
    staging.drop(pieces)
    underfull = packed.where("underfull").drop("underfull")
    searches = max(1, math.ceil(underfull.count() / search_group))
    met = underfull.groupBy(F.pmod(F.xxhash64("sequence_id"), F.lit(searches))).applyInPandas(swap, PLACED)
    return packed.where("not underfull").drop("underfull").unionByName(met)
