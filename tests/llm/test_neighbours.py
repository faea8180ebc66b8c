"""Found neighbours against brute force."""

import numpy as np
from pyspark.sql import functions as F

from headway.llm.neighbours import chi_square_cdf, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, block string, rank string"


def _table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x", "y") for i, v in rows], SCHEMA)


def _exact(rows, query_id, k=10):
    own = dict(rows)[query_id]
    return sorted((float(np.sqrt(((np.float32(v).astype(float) - np.float32(own).astype(float)) ** 2).sum())), i) for i, v in rows if i != query_id)[:k]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(15, 32))
    rows = [(i, (centres[i % 15] + rng.normal(size=32)).tolist()) for i in range(3000)]
    out = nearest_neighbours(_table(spark, rows), F.col("vec_id") % 100 == 0).collect()
    hits = 0
    for q in range(0, 3000, 100):
        got = sorted((r.rank, r.score, r.vec_id) for r in out if r.query_id == q)
        assert [g[0] for g in got] == list(range(1, 11)) and [g[1:] for g in got] == sorted(g[1:] for g in got)
        truth = dict((i, d) for d, i in _exact(rows, q, 3000))
        assert all(abs(truth[i] - d) < 1e-12 for _, d, i in got)
        hits += len({i for _, _, i in got} & {i for _, i in _exact(rows, q)})
    assert hits >= 0.95 * 300


def test_copies_odd_vectors_and_few_rows(spark):
    same, other = [1.0, 2.0, 3.0], [4.0, 5.0, 6.0]
    odd = [(1000, None), (1001, [0.0, 0.0, 0.0]), (1002, [1.0, None, 2.0]), (1003, [float("nan"), 1.0, 1.0]), (1004, [float("inf"), 1.0, 1.0]), (1005, []), (1006, [1.0]), (None, same)]
    copies = [(i, same) for i in range(500)] + [(600, other)]
    out = nearest_neighbours(_table(spark, copies + odd), F.col("vec_id") % 100 == 0).collect()
    assert {r.query_id for r in out} == {0, 100, 200, 300, 400, 600}
    for q in (0, 100, 600):
        assert [r.vec_id for r in sorted(out, key=lambda r: r.rank) if r.query_id == q] == [i for i in range(12) if i != q][:10]
    few = nearest_neighbours(_table(spark, [(0, same), (1, other)]), F.col("vec_id") == 0).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in few] == [(0, 1, 1)]
    assert nearest_neighbours(_table(spark, odd), F.col("vec_id") == 0).count() == 0


def test_chi_square():
    draws = (np.random.default_rng(1).normal(size=(100_000, 8)) ** 2).sum(1)
    for x in (2.0, 7.0, 15.0):
        assert abs(chi_square_cdf(np.array([x]), 8)[0] - (draws <= x).mean()) < 0.01
