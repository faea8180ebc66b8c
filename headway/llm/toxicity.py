"""Toxicity scores of whole texts by a small convolutional classifier.

Words are embedded by hashing the word and its beginnings; filters of several
widths slide over the embedded words and the largest response of each filter
over the whole text feeds a logistic output.

Every labelled text trains the network.  A few thousand of them give it a
starting point; then tasks learn from all labelled texts side by side, each on
its own copy of the network, and the changes are averaged.  Last, all labelled
texts are scored to calibrate a threshold for each language (told from the
text's own function words), which is folded into the score, so that 0.5 is the
decision point in every language.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from headway.llm.idfilter import rows_maybe_in
from headway.llm.staging import Staging

#: Frequent function words that tell a text's language.
FUNCTION_WORDS = {
    "en": "the of and to in that is was for it with as be on by this are from at".split(),
    "de": "der die und das ist nicht ein mit zu den von auf für im dem als auch es".split(),
    "fr": "le la les des et est un une du dans que pour pas sur au ne ce il".split(),
    "es": "el la los las de que y en un una por con no se su para al lo del".split(),
}
LANGUAGES = [*FUNCTION_WORDS, "other"]

WIDTHS = (1, 2, 3)
FILTERS = 12
DIMENSIONS = 16
BUCKETS = 1 << 16
BEGINNINGS = (4, 5, 6, 7)
_SLOTS = sum(WIDTHS)
#: Characters of text whose words are looked up together, and words of one text whose responses are held at once.
_PIECE_CHARS = 2_000_000
_PIECE_WORDS = 1 << 16
#: Texts of one step of training, and labelled texts that one copy of the network learns from.
_STEP = 64
_TEXTS_PER_COPY = 4096
#: Logits are counted in steps of this size to find the thresholds.
_LOGIT_STEP = 1 / 256


def _features(words: pa.Array) -> np.ndarray:
    """Buckets of each word and of its beginnings."""
    plain = pc.utf8_lower(pc.utf8_trim(words, characters=".,;:!?\"'()[]#$%&*-"))
    length = pc.utf8_length(plain).to_numpy(zero_copy_only=False)

    def buckets(parts: pa.Array, key: str) -> np.ndarray:
        hashed = pd.util.hash_array(parts.to_numpy(zero_copy_only=False), hash_key=key, categorize=False)
        return (hashed % BUCKETS).astype(np.int64)

    whole = buckets(plain, "the-entire-word.")
    beginnings = [np.where(length >= n, buckets(pc.utf8_slice_codeunits(plain, 0, n), "word-beginnings."), whole) for n in BEGINNINGS]
    return np.stack([whole, *beginnings], 1)


@dataclass
class ToxicityModel:
    """Embeddings, filters (one matrix over all word offsets) and the logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    bias: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES)))

    @classmethod
    def start(cls, seed: int) -> "ToxicityModel":
        rng = np.random.default_rng(seed)
        draw = lambda scale, *shape: rng.normal(0, scale, shape).astype(np.float32)
        pooled = len(WIDTHS) * FILTERS
        return cls(draw(0.02, BUCKETS, DIMENSIONS), draw(0.2, DIMENSIONS, _SLOTS * FILTERS),
                   np.zeros(pooled, np.float32), draw(0.2, pooled), -1.0)

    def responses(self, features: np.ndarray) -> np.ndarray:
        """What each word adds to each filter at each offset (words x offsets x filters)."""
        return self.embedding[features].mean(1) @ self.filters

    def pool(self, table: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest response of each filter over the text, and where it starts. Row 0 of ``table`` is padding."""
        padded = np.concatenate([[0], words, [0] * (max(WIDTHS) - 1)]).astype(np.int64)
        best = where = None
        for start in range(0, len(padded) - max(WIDTHS) + 1, _PIECE_WORDS):
            most, at = self._pool_piece(table, padded[start : start + _PIECE_WORDS + max(WIDTHS) - 1])
            if best is None:
                best, where = most, at
            else:
                best, where = np.maximum(best, most), np.where(most > best, at + start, where)
        return best, where

    def _pool_piece(self, table: np.ndarray, padded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best, where, slot = [], [], 0
        each = table[padded].reshape(len(padded), _SLOTS, FILTERS)
        for width in WIDTHS:
            n = len(padded) - width + 1
            total = each[:n, slot].copy()
            for offset in range(1, width):
                total += each[offset : offset + n, slot + offset]
            at = total.argmax(0)
            best.append(total[at, np.arange(FILTERS)])
            where.append(at)
            slot += width
        return np.concatenate(best), np.concatenate(where)

    def logit(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.bias

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The logit of each text before any threshold, and its language."""
        words, features, language = _index(texts)
        table = self.responses(features)
        table[0] = 0
        return self.logit(np.stack([self.pool(table, w)[0] for w in words])), language

    def parameters(self) -> np.ndarray:
        """All that training changes, as rows of DIMENSIONS numbers: the embedding, then the rest."""
        rest = np.concatenate([self.filters.ravel(), self.filter_bias, self.output, [self.bias]]).astype(np.float32)
        return np.concatenate([self.embedding, np.pad(rest, (0, -len(rest) % DIMENSIONS)).reshape(-1, DIMENSIONS)])

    def set_parameters(self, rows: np.ndarray) -> None:
        """The reverse of :meth:`parameters`."""
        pooled = len(self.output)
        self.embedding, rest = rows[:BUCKETS].copy(), rows[BUCKETS:].ravel()
        filters, self.filter_bias, self.output, bias = np.split(rest, np.cumsum([self.filters.size, pooled, pooled]))
        self.filters, self.bias = filters.reshape(self.filters.shape), float(bias[0])


def _index(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each text as numbers of distinct words (from 1), the features of those words, and each text's language.

    The language is the index in LANGUAGES of the one with most function words, ``other`` if there are none.
    """
    split = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pa.array(texts, pa.string())))
    coded = split.flatten().dictionary_encode()
    distinct = pa.concat_arrays([pa.array([""]), coded.dictionary])
    number = np.where(pc.equal(distinct, "").to_numpy(zero_copy_only=False), 0, np.arange(len(distinct)))
    words = np.split(number[coded.indices.to_numpy() + 1], split.offsets.to_numpy()[1:-1])
    lower = pc.utf8_lower(distinct)
    held = np.stack([pc.is_in(lower, pa.array(f)).to_numpy(zero_copy_only=False) for f in FUNCTION_WORDS.values()], 1)
    votes = np.stack([held[w].sum(0) for w in words])
    return words, _features(distinct), np.where(votes.max(1) > 0, votes.argmax(1), len(FUNCTION_WORDS))


def _pieces(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, null as empty, in lists of about ``_PIECE_CHARS`` characters."""
    piece, size = [], 0
    for text in texts:
        piece.append(text.as_py() or "")
        size += len(piece[-1])
        if size >= _PIECE_CHARS:
            yield piece
            piece, size = [], 0
    if piece:
        yield piece


class _Learner:
    """Steps of gradient descent on a model, shorter for parameters that have changed much (``squares``)."""

    NAMES = ("embedding", "filters", "filter_bias", "output")

    def __init__(self, model: ToxicityModel, toxic_share: float, rate: float = 0.05):
        self.model, self.rate = model, rate
        self.weights = 0.5 / np.clip([1 - toxic_share, toxic_share], 1e-9, None)
        self.squares = {n: np.full_like(getattr(model, n), 1e-6) for n in self.NAMES}

    def _step(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        self.squares[name][rows] += gradient**2
        getattr(self.model, name)[rows] -= self.rate * gradient / np.sqrt(self.squares[name][rows])

    def learn(self, words: list[np.ndarray], features: np.ndarray, toxic: np.ndarray) -> None:
        """One step on some texts, given as numbers of words in ``features``."""
        model = self.model
        used, local = np.unique(np.concatenate([[0], *words]), return_inverse=True)
        local = np.split(local[1:], np.cumsum([len(w) for w in words])[:-1])
        shared = features[used]
        embedded = model.embedding[shared].mean(1)
        table = embedded @ model.filters
        table[0] = 0
        pooled, where = map(np.stack, zip(*(model.pool(table, w) for w in local)))
        active = pooled + model.filter_bias
        error = (1 / (1 + np.exp(-model.logit(pooled))) - toxic) * self.weights[toxic] / len(words)
        inner = (error[:, None] * model.output * (active > 0)).astype(np.float32)
        back, slot = np.zeros_like(table), 0
        for k, width in enumerate(WIDTHS):
            columns = slice(k * FILTERS, (k + 1) * FILTERS)
            for offset in range(width):
                for w, at, g in zip(local, where[:, columns], inner[:, columns]):
                    padded = at + offset - 1  # where the text's own words are
                    own = (padded >= 0) & (padded < len(w))
                    np.add.at(back, (w[padded[own]], (slot + offset) * FILTERS + np.flatnonzero(own)), g[own])
            slot += width
        back[0] = 0
        self._step("output", np.maximum(active, 0).T @ error)
        model.bias -= self.rate * float(error.sum())
        self._step("filter_bias", inner.sum(0))
        touched = np.flatnonzero(np.abs(back).sum(1))
        to_words = back[touched] @ model.filters.T / features.shape[1]
        self._step("filters", embedded[touched].T @ back[touched])
        rows, inverse = np.unique(shared[touched], return_inverse=True)
        gradient = np.zeros((len(rows), DIMENSIONS), np.float32)
        np.add.at(gradient, inverse.reshape(-1), np.repeat(to_words, features.shape[1], 0))
        self._step("embedding", gradient, rows)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 12, seed: int = 5) -> ToxicityModel:
    """Train on texts that fit the memory of one process, and calibrate the thresholds on them.

    Without texts of both labels there is nothing to tell apart: every score is 0.
    """
    return _train(texts, toxic, epochs, seed).model


def _train(texts: list[str], toxic: np.ndarray, epochs: int = 12, seed: int = 5) -> _Learner:
    learner = _Learner(ToxicityModel.start(seed), float(toxic.mean()) if len(toxic) else 0.0)
    if len(set(toxic.tolist())) < 2:
        learner.model.thresholds += 1e3
        return learner
    words, features, _ = _index(texts)
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for some in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // _STEP)):
            learner.learn([words[i] for i in some], features, toxic[some])
    logits, language = learner.model.logits(texts)
    learner.model.thresholds = _thresholds(language, np.round(logits / _LOGIT_STEP), toxic, np.ones(len(texts), int))
    return learner


def _thresholds(language: np.ndarray, place: np.ndarray, toxic: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Each language's threshold, from numbers of texts by language, logit (in steps) and label.

    A language with fewer than ten texts of either label takes the threshold of all texts together.
    """

    def threshold(rows: np.ndarray) -> float:
        """The middle of the gap between two neighbouring logits that parts the labels with fewest errors."""
        logits, at = np.unique(place[rows], return_inverse=True)
        counts = np.zeros((2, len(logits)), np.int64)
        np.add.at(counts, (toxic[rows], at), texts[rows])
        wrong = counts[1].cumsum()[:-1] + counts[0][::-1].cumsum()[::-1][1:]
        if not len(wrong):
            return float(logits[0]) * _LOGIT_STEP
        best = np.flatnonzero(wrong == wrong.min())
        gap = best[np.argmax(logits[best + 1] - logits[best])]
        return float(logits[gap] + logits[gap + 1]) / 2 * _LOGIT_STEP

    own = [language == k for k in range(len(LANGUAGES))]
    enough = [min(texts[rows & (toxic == label)].sum() for label in (0, 1)) >= 10 for rows in own]
    overall = threshold(np.ones(len(place), bool))
    return np.array([threshold(rows) if many else overall for rows, many in zip(own, enough)])


def train_on(docs: DataFrame, labels: DataFrame, usable: Column, start_rows: int = 2000, start_chars: int = 20_000) -> ToxicityModel:
    """Train on every labelled document where ``usable`` (over doc_id) holds.

    The network starts from what ``start_rows`` documents of each label teach
    it, of at most ``start_chars`` characters, which bounds what the
    application's main process holds.  All labelled documents, of any length,
    then train it further and set the thresholds.
    """
    known = labels.where(usable & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    staging = Staging(docs.sparkSession, "toxicity")
    # Texts move once, and by the filter only those that have a label.  Both sides are dealt
    # alike, so the join leaves them in place: one share for each copy of the network.
    shares = max(1, math.ceil(known.count() / _TEXTS_PER_COPY))
    texts = rows_maybe_in(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), known, "doc_id")
    rows = staging.write(
        texts.repartition(shares, "doc_id").join(known.repartition(shares, "doc_id"), "doc_id")
        .withColumns({"share": F.spark_partition_id(), "draw": F.xxhash64("text", "doc_id")}).sortWithinPartitions("draw", "toxic"))
    drawn = [rows.where((F.col("toxic") == label) & (F.length("text") <= start_chars)).select("doc_id", "toxic", "draw")
             .orderBy("draw", "doc_id").limit(start_rows) for label in (0, 1)]
    first = drawn[0].union(drawn[1]).distinct()
    some = (rows.join(F.broadcast(first), ["doc_id", "toxic", "draw"])
            .select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text", "toxic"]))
    learner = _train(some["text"].tolist(), some["toxic"].to_numpy(int))
    counts = dict(rows.groupBy("toxic").count().collect())
    if len(counts) == 2:
        learner.weights = 0.5 * sum(counts.values()) / np.array([counts[0], counts[1]])
        _learn_from_all(rows, learner)
        _calibrate(rows, learner.model)
    staging.drop(rows)
    return learner.model


def _learn_from_all(rows: DataFrame, learner: _Learner) -> None:
    """Let a copy of the learner learn from each share of ``rows``, and take over the mean of their changes.

    A parameter's mean is over the copies that changed it, so that rare words count.
    """
    names = [f"d{i}" for i in range(DIMENSIONS)]

    def changes_of(taught: _Learner) -> pa.RecordBatch:
        change = taught.model.parameters() - learner.model.parameters()
        changed = np.flatnonzero(change.any(1))
        return pa.RecordBatch.from_arrays([pa.array(changed, pa.int32()), *map(pa.array, change[changed].T.copy())], ["place", *names])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = share = None
        for batch in batches:
            shares = batch.column("share").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shares)) + 1), len(shares)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if start < end and (own is None or shares[start] != share):
                    if own is not None:
                        yield changes_of(own)
                    own, share = copy.deepcopy(learner), shares[start]
                toxic = batch.column("toxic").to_numpy()[start:end]
                for texts in _pieces(batch.column("text").slice(start, end - start)):
                    words, features, _ = _index(texts)
                    for some in np.array_split(np.arange(len(texts)), math.ceil(len(texts) / _STEP)):
                        own.learn([words[i] for i in some], features, toxic[some])
                    toxic = toxic[len(texts):]
        if own is not None:
            yield changes_of(own)

    changes = rows.select("text", "toxic", "share").mapInArrow(learn, "place int, " + ", ".join(f"{n} float" for n in names))
    mean = changes.groupBy("place").agg(*[F.avg(n).cast("float").alias(n) for n in names]).toArrow()
    parameters = learner.model.parameters()
    parameters[mean["place"].to_numpy()] += np.stack([mean[n].to_numpy() for n in names], 1)
    learner.model.set_parameters(parameters)


def _calibrate(rows: DataFrame, model: ToxicityModel) -> None:
    """Set the model's thresholds from the logits of all ``rows``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.logits(texts) for texts in _pieces(batch.column("text"))]
            if found:
                logits, language = map(np.concatenate, zip(*found))
                places = np.round(np.clip(logits, -50, 50) / _LOGIT_STEP).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(places), batch.column("toxic")], ["language", "place", "toxic"])

    placed = rows.select("text", "toxic").mapInArrow(place, "language int, place int, toxic int")
    counted = placed.groupBy("language", "place", "toxic").count().toArrow()
    model.thresholds = _thresholds(*(counted[c].to_numpy() for c in ("language", "place", "toxic", "count")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, of every whole text; 0.5 and more is toxic.

    A null text scores as an empty one.  A column named ``toxicity`` is
    replaced; all others stay as they are.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in _pieces(batch.column(batch.schema.get_field_index("text"))):
                logits, language = model.logits(texts)
                scores.append(1 / (1 + np.exp(-np.clip(logits - model.thresholds[language], -700, 700))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores), pa.float64())], [*batch.schema.names, "toxicity"])

    kept = docs.drop("toxicity")
    return kept.mapInArrow(score, StructType([*kept.schema.fields, StructField("toxicity", DoubleType())]))
