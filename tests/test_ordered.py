"""Bucketed neighbour lookups equal plain per-partition windows, whatever the bucket width."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from headway.operators.ordered import (
    max_before,
    neighbours_in_order,
    next_in_order,
    previous_in_order,
    rank_in_order,
    running_sum_in_order,
)


@pytest.fixture(scope="module")
def sequence(spark):
    rng = random.Random(11)
    rows = []
    for feed in ["hot", "a", "b", None]:
        orders = rng.sample(range(0, 5000), 300 if feed == "hot" else rng.randint(1, 40))
        for o in orders:
            rows.append((feed, o, rng.choice(["x", "y", None]), rng.randint(0, 99)))
    return spark.createDataFrame(rows, "feed STRING, o BIGINT, v STRING, n BIGINT")


@pytest.mark.parametrize("width", [1, 7, 100, 100_000])
def test_previous_and_next_equal_lag_and_lead(spark, sequence, width):
    w = Window.partitionBy("feed").orderBy("o")
    expected = sequence.select(
        "feed", "o", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    bucket = F.floor(F.col("o") / width)
    got = next_in_order(previous_in_order(sequence, ["feed"], "o", ["v"], bucket), ["feed"], "o", ["v"], bucket)
    both = neighbours_in_order(sequence, ["feed"], "o", ["v"], bucket)

    def key(r):
        return (r.feed or "", r.o)
    assert sorted(got.select("feed", "o", "prev_v", "next_v").collect(), key=key) == sorted(
        expected.collect(), key=key)
    assert sorted(both.select("feed", "o", "prev_v", "next_v").collect(), key=key) == sorted(
        expected.collect(), key=key)


@pytest.mark.parametrize("width", [1, 13, 100_000])
def test_rank_and_running_max(spark, sequence, width):
    w = Window.partitionBy("feed").orderBy("o")
    expected = sequence.select(
        "feed", "o", F.row_number().over(w).cast("bigint").alias("rank"),
        F.max("n").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"))
    bucket = F.floor(F.col("o") / width)
    ranked = rank_in_order(sequence, ["feed"], "o", bucket)
    got = max_before(ranked, ["feed"], ["o"], "n", bucket, "before")
    got = running_sum_in_order(got, ["feed"], ["o"], "n", bucket, "total")
    def key(r):
        return (r.feed or "", r.o)
    assert sorted(got.select("feed", "o", "rank", "before", "total").collect(), key=key) == sorted(
        expected.collect(), key=key)
