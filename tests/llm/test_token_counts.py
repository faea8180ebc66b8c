"""The automaton counts what a plain greedy longest match counts."""

import os
import random

from headway.llm.token_counts import LongestMatchCounter, byte_level_vocabulary, count_tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _greedy(data: bytes, vocabulary: set[bytes]) -> int:
    at = pieces = 0
    longest = max(map(len, vocabulary))
    while at < len(data):
        at += next(n for n in range(min(longest, len(data) - at), 0, -1) if data[at : at + n] in vocabulary)
        pieces += 1
    return pieces


def test_random_vocabularies():
    rng = random.Random(2)
    for _ in range(30):
        vocabulary = {bytes([b]) for b in range(256)} | {bytes(rng.choices(b"abc", k=rng.randint(2, 7))) for _ in range(25)}
        counter = LongestMatchCounter(sorted(vocabulary))
        for _ in range(40):
            data = bytes(rng.choices(b"abcd", k=rng.randint(0, 40)))
            assert counter.count(data) == _greedy(data, vocabulary)


def test_documents(documents, prose):
    vocabulary = set(byte_level_vocabulary(VOCABULARY))
    rows = [(1, prose(300)), (2, ""), (3, None), (4, "été 你好\n\tx" + "y" * 3000), (None, "a"), (5, "dup"), (5, "dup")]
    out = [(r.doc_id, r.n_words, r.n_tokens) for r in count_tokens(documents(rows), VOCABULARY).collect()]
    words = [(i, (t or "").split()) for i, t in rows]
    assert sorted(out, key=repr) == sorted(((i, len(w), sum(_greedy(b" " + x.encode(), vocabulary) for x in w)) for i, w in words), key=repr)
    assert count_tokens(documents([]), VOCABULARY).count() == 0
