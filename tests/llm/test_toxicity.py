"""The classifier on held-out rows, and on odd ones."""

import random

import numpy as np
from pyspark.sql import functions as F

from headway.llm import toxicity
from headway.llm.toxicity import score_toxicity, train, train_on


def test_held_out_accuracy(spark, documents, prose):
    rng = random.Random(1)
    insults = ["dreckword", "foulness", "vileperson"]  # made up for the test

    def text(toxic):
        words = ("the of and " + prose(60)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(insults)
        return " ".join(words)

    rows = [(i, text(i % 4 == 0)) for i in range(1500)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1500)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    model = train_on(documents(rows), labels, F.col("doc_id") % 5 != 0)
    scored = score_toxicity(documents(rows), model)
    assert scored.columns == [*documents([]).columns, "toxicity"]
    held = [(r.toxicity >= 0.5) == (r.doc_id % 4 == 0) for r in scored.where("doc_id % 5 = 0").collect()]
    assert np.mean(held) > 0.97
    odd = score_toxicity(documents([(1, None), (2, ""), (3, "x " * 50_000), (None, "hello")]), model).collect()
    assert len(odd) == 4 and all(0 <= r.toxicity <= 1 for r in odd)
    assert odd[0].toxicity == odd[1].toxicity
    assert score_toxicity(documents([]), model).count() == 0


def test_without_both_labels_nothing_is_toxic(documents):
    model = train([], np.zeros(0, int))
    assert score_toxicity(documents([(1, "a b c")]), model).first().toxicity < 0.01


def test_every_labelled_text_teaches(spark, documents, prose):
    """Only long texts, which the first few thousand rows leave out, hold the second insult."""
    rows = []
    for i in range(1200):
        toxic = i % 3 == 0
        word = ("foulness" if i % 2 else "vileperson") if toxic else prose(1)  # made up for the test
        rows.append((i, f"{prose(30)} {word} {prose(30 if i % 2 else 4200)}"))
    assert all((len(text) > 20_000) == (i % 2 == 0) for i, text in rows)
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1200)], "doc_id long, toxic int")
    model = train_on(documents(rows), labels, F.lit(True))
    fresh = documents([(i, f"{prose(40)} vileperson {prose(20)}" if i < 50 else prose(61)) for i in range(100)])
    right = [(r.toxicity >= 0.5) == (r.doc_id < 50) for r in score_toxicity(fresh, model).collect()]
    assert np.mean(right) > 0.95


def test_a_long_text_is_scored_in_pieces_like_a_whole(monkeypatch, prose):
    texts = [prose(n) for n in (1, 2, 50, 333)] + ["", " "]
    model = toxicity.ToxicityModel.start(1)
    whole, _ = model.logits(texts)
    monkeypatch.setattr(toxicity, "_PIECE_WORDS", 7)
    assert np.array_equal(model.logits(texts)[0], whole)
