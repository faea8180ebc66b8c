"""Common lines leave every document; all else stays byte for byte."""

from collections import Counter

from headway.llm.lines import drop_common_lines


def _key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


def test_equals_plain_counting(documents, prose):
    rows = [(i, f"{prose(9)}\n  MENU \t\nÉtude\n\n{'étude' if i % 2 else 'x'}\nmenu\n{prose(5)}") for i in range(12)]
    rows += [(20, None), (21, ""), (22, "menu"), (23, "only\nhere\n"), (24, " menu"), (25, "a\n" * 50_000), (None, "menu\nb")] + [(30, "copy\nx")] * 9
    seen = Counter(k for _, t in rows for k in {_key(x) for x in (t or "").split("\n")} if k)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if seen[_key(x)] < 10]
        expected.append((i, text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)))
    for broadcast_lines in (100, 0):  # sent to every task, or only to the texts that hold them
        out = drop_common_lines(documents(rows), 10, broadcast_lines)
        got = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)
        assert {c for c in documents(rows).columns} < set(out.columns)
    assert drop_common_lines(documents([]), 10).count() == 0
