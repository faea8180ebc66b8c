"""Pattern matches against the plain expressions, and what the field adds. All personal data here is made up."""

import random
import re

from headway.llm.personal_data import KINDS, find_personal_data, luhn, mentions_of, pattern_spans, train, train_on

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _plain(text):
    def passes(kind, match):
        digits = re.sub(r"\D", "", match)
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        return kind == 0 or (13 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)

    return [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if passes(k, m[0])]


def test_patterns_equal_the_plain_expressions():
    rng = random.Random(5)
    for alphabet in ("a@.-1 ", "12.345 -+()", "0123456789 -", "+1 234567890().-@x"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert pattern_spans(text) == _plain(text), text
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_repeated_number_without_its_code_is_added(documents, prose):
    rng = random.Random(7)

    def phone():
        return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = []
    for _ in range(300):
        noise = [f"{rng.randint(1, 99999)}", f"x{rng.randint(10**9, 10**10)}y", f"{rng.randint(10**15, 10**16)}"]
        texts.append(f"{prose(5)} +1 {phone()} {prose(5)} {rng.choice(noise)} {prose(5)} a{rng.randint(1, 99)}@mail.example.com {rng.choice(noise)}")
    field = train(texts)
    text = f"{prose(9)} call +1 (403) 555-0188 {prose(200)} or 403-555-0188, room 1200 {prose(3)}"
    rows = [(1, text), (2, None), (3, ""), (4, "1" * 50_000), (5, "a" * 50_000 + "@"), (6, "room 403-555-0188"), (None, "x@y.example"), (1, text)]
    out = find_personal_data(documents(rows), field).collect()
    assert len(out) == len(rows)
    spans = {r.doc_id: [(s.kind, s.text, s.by_pattern) for s in r.spans] for r in out}
    assert spans[1] == [("phone", "+1 (403) 555-0188", True), ("phone", "403-555-0188", False)]
    for repeated in ("403 555 0188", "(403) 555-0188"):
        again = f"{prose(9)} call +1 (403) 555-0188 {prose(200)} or {repeated}, room 1200 {prose(3)}"
        (row,) = find_personal_data(documents([(1, again)]), field).collect()
        assert [s.text for s in row.spans] == ["+1 (403) 555-0188", repeated]
    assert spans[2] == spans[3] == spans[5] == spans[6] == []
    assert spans[None] == [("email", "x@y.example", True)]
    assert find_personal_data(documents([]), field).count() == 0
    added = [s for r in find_personal_data(documents(list(enumerate(texts))), field).collect() for s in r.spans if not s.by_pattern]
    assert len(added) < 3 and set(KINDS) == {"email", "ip", "card", "phone"}


def test_failed_card_numbers_are_not_added(documents, prose):
    rng = random.Random(11)

    def card(valid):
        while True:
            number = str(rng.randint(4 * 10**15, 5 * 10**15 - 1))
            if luhn(number) == valid:
                return number

    texts = [f"{prose(8)} {card(True)} {prose(8)} {card(False)} {prose(4)} a{i}@mail.example.com +1 (403) 555-{i:04}" for i in range(200)]
    field = train_on(documents(list(enumerate(texts)) + [(None, texts[0])] * 50 + [(1, None)]), rows=150)
    again = [f"{t} {prose(9)} 403-555-{i:04}" for i, t in enumerate(texts)]
    out = find_personal_data(documents(list(enumerate(again))), field).collect()
    assert [[s.text for s in r.spans if not s.by_pattern] for r in sorted(out)] == [[f"403-555-{i:04}"] for i in range(200)]
    assert find_personal_data(documents([(1, "4111111111111112")]), train_on(documents([]))).first().spans == []


def test_mentions_take_in_digit_groups():
    text = "12 apples, 403 555 0188 10.0.0.1 (403) 555-0188. 5 2nd <a@b.example> 1-2x"
    found = [m.text for m in mentions_of(text, pattern_spans(text))]
    assert found == ["12", "403 555 0188", "10.0.0.1", "(403) 555-0188", "5", "2nd", "a@b.example", "1-2x"]
