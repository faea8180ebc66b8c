"""Finding personal data: patterns, and a skip-chain conditional random field for what patterns miss.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
What remains are mentions a pattern cannot judge alone, such as a phone number
repeated without its country code.  The mentions of a document form a chain;
mentions that repeat or end alike are linked however far apart they stand.
Loopy message passing over chain and skip links then gives each open mention
the label that fits its own shape, its neighbours and its repetitions, while
pattern matches keep theirs.  A mention is added only under the kind of a match
that it is linked to.  All weights are learned from pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = (*KINDS, "none")
NONE = len(KINDS)

#: Patterns start where a run of their first characters starts, which keeps the search linear.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Digit groups joined as in phone numbers, up to the end of a word, or else one word.
_MENTION = re.compile(
    r"(?<![^\s,;])(?:\(?[0-9]+(?:(?:\) ?| \(|[ .-])[0-9]+)+(?=[.!?:)\"']*(?:[\s,;]|$))|[^\s,;]*[0-9@][^\s,;]*)"
)
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match that passes its test, by kind and start."""
    found = [(0, a, b) for a, b in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


@dataclass
class Mention:
    start: int
    end: int
    text: str
    label: int  # NONE for open mentions


def mentions_of(text: str, spans: list[tuple[int, int, int]]) -> list[Mention]:
    """Pattern matches and all other strings with digits or an at sign, in text order, none overlapping."""
    out, free = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= free:
            out.append(Mention(a, b, text[a:b], kind))
            free = b
    fixed, at = sorted(out, key=lambda m: m.start), 0
    m = _MENTION.search(text)
    while m:
        a, b = m.span()
        while at < len(fixed) and fixed[at].end <= a:
            at += 1
        if at < len(fixed) and fixed[at].start < b:  # only digit groups before the match are a mention of their own
            b = text.rfind(" ", a, fixed[at].start)
        if b > a:
            word = text[a:b].rstrip(".!?:)\"'")
            out.append(Mention(a, a + len(word), word, NONE))
        m = _MENTION.search(text, b if b > a else fixed[at].end)
    return sorted(out, key=lambda m: m.start)


def shape(mention: str) -> np.ndarray:
    """What a mention looks like: digits, separators, letters, and a card number's check digit."""
    number = "".join(filter(str.isdecimal, mention))
    digits = len(number)
    letters = sum(map(str.isalpha, mention))
    return np.array(
        [1, "@" in mention, mention.count(".") == 3, "+" in mention, "-" in mention or " " in mention, "(" in mention, digits > 12, 7 <= digits <= 12,
         digits < 7, letters > 0, letters > digits, len(mention) > 24, 13 <= digits <= 19 and luhn(number)],
        float,
    )


def _link_keys(mention: str) -> list[str]:
    """Mentions that share a key are linked: the same string, or the same last seven digits."""
    digits = "".join(filter(str.isdigit, mention))
    return [mention.lower(), *([digits[-7:]] if len(digits) >= 7 else [])]


def links_of(mentions: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain links between neighbours, and skip links from each mention to the last one that shares a key."""
    skip, last = set(), {}
    for i, m in enumerate(mentions):
        for key in _link_keys(m.text):
            if key in last:
                skip.add((last[key], i))
            last[key] = i
    return [(i, i + 1) for i in range(len(mentions) - 1)], sorted(skip)


def supported_kinds(mentions: list[Mention]) -> list[set[int]]:
    """For each mention, the kinds of the pattern matches that share a link key with it."""
    kinds: dict[str, set[int]] = {}
    for m in mentions:
        if m.label != NONE:
            for key in _link_keys(m.text):
                kinds.setdefault(key, set()).add(m.label)
    return [set().union(*(kinds.get(key, ()) for key in _link_keys(m.text))) for m in mentions]


@dataclass
class SkipChainField:
    """Log potentials: label by shape, label by neighbouring label, label by linked label."""

    by_shape: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def label(self, mentions: list[Mention], turns: int = 8) -> list[int]:
        """The most likely label of each mention by loopy sum-product; pattern matches keep theirs."""
        own = np.stack([shape(m.text) for m in mentions]) @ self.by_shape
        for i, m in enumerate(mentions):
            if m.label != NONE:
                own[i] = np.where(np.arange(len(LABELS)) == m.label, 0, -50)
        chain, skip = links_of(mentions)
        pairs = np.array(chain + skip, int).reshape(-1, 2)
        if not len(pairs):
            return own.argmax(1).tolist()
        potential = np.concatenate([np.repeat(self.chain[None], len(chain), 0), np.repeat(self.skip[None], len(skip), 0)])
        source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
        potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
        back = (np.arange(len(source)) + len(pairs)) % len(source)
        sent = np.zeros((len(source), len(LABELS)))
        for _ in range(turns):
            belief = own.copy()
            np.add.at(belief, target, sent)
            message = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + potential, axis=1)
            sent = (sent + message - np.logaddexp.reduce(message, 1)[:, None]) / 2  # damped, for loops
        belief = own.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(1).tolist()


def train(texts: list[str], steps: int = 200) -> SkipChainField:
    """Learn each kind of potential by itself from the labels that patterns give."""
    features, labels = [np.zeros(len(shape("")))], [NONE]
    counts = {"chain": np.ones((len(LABELS), len(LABELS))), "skip": np.ones((len(LABELS), len(LABELS))) * 0.1 + np.eye(len(LABELS))}
    for text in texts:
        mentions = mentions_of(text, pattern_spans(text))
        features += [shape(m.text) for m in mentions]
        labels += [m.label for m in mentions]
        for name, pairs in zip(("chain", "skip"), links_of(mentions)):
            for a, b in pairs:
                # An open mention that repeats a match is what the field is to judge, so it teaches nothing.
                if name == "chain" or NONE not in (mentions[a].label, mentions[b].label):
                    counts[name][mentions[a].label, mentions[b].label] += 1
    x, y = np.stack(features), np.eye(len(LABELS))[labels]
    weights = np.zeros((x.shape[1], len(LABELS)))
    for _ in range(steps):
        score = x @ weights
        share = np.exp(score - np.logaddexp.reduce(score, 1)[:, None])
        weights += 2.0 * (x.T @ (y - share) / len(x) - 1e-4 * weights)

    def association(table: np.ndarray) -> np.ndarray:
        joint = (table + table.T) / (2 * table.sum())
        return np.log(joint / np.outer(joint.sum(1), joint.sum(0)))

    skip = association(counts["skip"])
    skip[NONE], skip[:, NONE] = skip.min(), skip.min()
    skip[NONE, NONE] = 0
    return SkipChainField(weights, association(counts["chain"]), skip)


def train_on(docs: DataFrame, rows: int = 2000, max_chars: int = 20_000) -> SkipChainField:
    """Train on at most ``rows`` different texts that hold a digit or an at sign, drawn by a hash of the text.

    The draw is made on the hashes alone; only the chosen texts are moved.
    """
    able = docs.where((F.length("text") <= max_chars) & F.col("text").rlike("[0-9@]")).select(F.xxhash64("text").alias("drawn"), "text")
    last = able.select("drawn").distinct().orderBy("drawn").limit(rows).agg(F.max("drawn")).first()[0]
    chosen = able.where(F.col("drawn") <= F.lit(last)).groupBy("drawn").agg(F.min("text").alias("text"))
    return train([r["text"] for r in chosen.orderBy("drawn").toLocalIterator()])


def find_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data in every whole text: doc_id and spans (kind, start, end, text, by_pattern).

    Positions count code points, the end is exclusive.  Spans come by kind
    (email, ip, card, phone) and start; ``by_pattern`` tells matches from what
    the field added.  It only looks at texts with a match, since elsewhere an
    open mention repeats nothing and has but its shape.  Null and empty texts
    have none; repeated rows are each searched; an empty table gives no rows.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("text", pa.string()), ("by_pattern", pa.bool_())])

    def spans_of(text: str) -> list[dict]:
        base = pattern_spans(text)
        every = [(*s, True) for s in base]
        mentions = mentions_of(text, base) if base else []
        if any(m.label == NONE for m in mentions):
            every += [
                (label, m.start, m.end, False)
                for m, label, kinds in zip(mentions, field.label(mentions), supported_kinds(mentions))
                if m.label == NONE and label in kinds and m.end > m.start
            ]
        return [{"kind": KINDS[k], "start": a, "end": b, "text": text[a:b], "by_pattern": p} for k, a, b, p in sorted(every)]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spans_of(t.as_py() or "") for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(span))], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long, text: string, by_pattern: boolean>>"
    )
