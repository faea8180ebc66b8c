"""Documents packed whole: every id in one place, and hardly more sequences than the ids need."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from headway.llm.swap_packing import best_fit, pack_whole_documents, swap_until_empty

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fewest(lengths, capacity):
    """The fewest bins by trying all subsets."""
    n = len(lengths)
    fits = [s for s in range(1, 2**n) if sum(lengths[i] for i in range(n) if s >> i & 1) <= capacity]
    need = [0] + [n] * (2**n - 1)
    for s in range(1, 2**n):
        need[s] = min(need[s & ~f] + 1 for f in fits if s & f)
    return need[-1]


def test_best_fit_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, room = best_fit(lengths, 100), []
    for i in np.argsort(-lengths, kind="stable"):
        fitting = [b for b, free in enumerate(room) if free >= lengths[i]]
        if not fitting:
            fitting, room = [len(room)], [*room, 100]
        assert room[bins[i]] == min(room[b] for b in fitting)
        room[bins[i]] -= lengths[i]


def test_swaps_never_overfill_and_raise_the_squared_fill():
    rng = np.random.default_rng(2)
    for low, high in ((200, 700), (1, 60), (340, 360), (1000, 1000)):
        lengths = rng.integers(low, high + 1, 400)
        before = best_fit(lengths, 1000)
        after = swap_until_empty(lengths, before, 1000)
        full = [np.bincount(b, lengths) for b in (before, after)]
        assert full[1].max() <= 1000
        assert (full[1] ** 2).sum() >= (full[0] ** 2).sum()
        assert len(set(after)) <= len(set(before))


def test_swaps_come_near_the_fewest_bins():
    rng = np.random.default_rng(3)
    found = [[], []]
    for _ in range(15):
        lengths = rng.integers(15, 70, 8)
        one_each = np.arange(8)
        found[0].append(len(set(swap_until_empty(lengths, one_each, 100))))
        found[1].append(_fewest(lengths.tolist(), 100))
    assert sum(found[0]) <= sum(found[1]) + 2
    # An exchange of one for one, and of two for one, is needed to empty a bin here.
    assert len(set(swap_until_empty(np.array([60, 30, 50, 40, 20]), np.array([0, 0, 1, 1, 2]), 100))) == 2


@pytest.mark.parametrize("first_group, search_group", [(5000, 20_000), (20, 15)])
def test_documents_stay_whole(documents, prose, first_group, search_group):
    rows = [(i, prose(5 + 7 * (i % 40))) for i in range(120)] + [(200, None), (201, ""), (202, prose(900)), (203, "x" * 3000)] + [(None, "same")] * 3
    plain = Tokenizer.from_file(VOCABULARY)
    out = pack_whole_documents(documents(rows), VOCABULARY, 256, 0, first_group, search_group).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    total = 0
    for doc_id, text in rows:
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        total += len(ids)
        if doc_id is None:
            continue
        held = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length) for r in held] == [(n, s, min(256, len(ids) - s)) for n, s in enumerate(range(0, len(ids), 256))]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in held)
    assert len(pieces[None]) == 3
    for held in sequences.values():
        held = sorted(held, key=lambda r: r.offset)
        assert all(b.offset == a.offset + a.length for a, b in zip(held, held[1:])) and held[0].offset == 0
        assert held[-1].offset + held[-1].length <= 256
    assert len(sequences) <= 1.05 * total / 256
    assert pack_whole_documents(documents([]), VOCABULARY).count() == 0
