"""Removed bytes against sliding a window over every text."""

import random

from headway.llm.repeats import remove_repeats


def _plain(rows, length):
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            if doc_id is not None:
                first[data[i : i + length]] = min(doc_id, first.get(data[i : i + length], doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if doc_id is not None and first[data[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        spans = [i for i in range(len(data)) if gone[i] and not (i and gone[i - 1])]
        out.append((doc_id, len(data), len(spans), bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


def test_equals_a_sliding_window(documents, prose):
    rng = random.Random(8)
    passages = [prose(rng.randint(6, 40)) + " é" for _ in range(12)]
    rows = [(i, " ".join(rng.choice(passages) if rng.random() < 0.3 else prose(rng.randint(1, 20)) for _ in range(rng.randint(1, 8)))) for i in range(150)]
    rows += [(i + 200, rows[i][1]) for i in range(0, 40, 3)]  # whole copies
    rows += [(300, "ab" * 400), (301, "ab" * 300), (302, "x" * 49), (303, "x" * 49), (304, "x" * 50), (305, "x" * 51), (306, None), (307, "")]
    rows += [(5, rows[5][1]), (5, passages[0] + passages[1]), (None, rows[9][1]), (None, None), (-3, passages[2])]
    rng.shuffle(rows)
    out = remove_repeats(documents(rows)).collect()
    assert sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in out), key=repr) == _plain(rows, 50)
    assert all(r.n_bytes - len(r.kept) == sum(s.end - s.start for s in r.spans) for r in out)
    assert remove_repeats(documents([])).count() == 0
