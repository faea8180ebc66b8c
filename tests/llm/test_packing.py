"""Packed sequences give back every document's ids."""

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from headway.llm.packing import first_fit_decreasing, pack_documents
from headway.llm.tokens import CachedTokenizer

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", "don't STOP  now\t\tplease", "a b c é É İSTANBUL ΟΔΟΣ", "<|endoftext|> x<|startoftext|>y", "x" * 5000, "\x1c\x1d 你好 123 !!??\n\n",
       " ́x", "l'été d’hier 'S 'll"]


def test_cached_ids_equal_those_of_the_whole_text(prose):
    plain, cached = Tokenizer.from_file(VOCABULARY), CachedTokenizer(VOCABULARY)
    for text in [*ODD, " ".join(ODD), prose(3000), "\n".join(ODD)]:
        assert cached.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_equals_a_plain_search():
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    bins, offsets = first_fit_decreasing(lengths, 100)
    room = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [100] * (at == len(room))
        assert (bins[i], offsets[i]) == (at, 100 - room[at])
        room[at] -= lengths[i]


def test_every_id_lies_in_exactly_one_piece(documents, prose):
    rows = [(i, prose(20 + 13 * i)) for i in range(60)] + [(100 + i, t) for i, t in enumerate(ODD)] + [(200, None)] + [(None, "same")] * 3
    plain = Tokenizer.from_file(VOCABULARY)
    out = pack_documents(documents(rows), VOCABULARY, capacity=256, group_pieces=50).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in out:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in dict(rows).items():
        if doc_id is not None:
            ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
            at = 0
            for r in sorted(pieces[doc_id], key=lambda r: r.start):
                assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at : at + r.length].tobytes()))
                at += r.length
            assert at == len(ids)
    assert len(pieces[None]) == 3
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert sum(r.length for r in out) > 0.9 * 256 * len(sequences)
    assert pack_documents(documents([]), VOCABULARY).count() == 0
