"""Type-2 history against a plain Python model of the rules, on hand-made and real snapshots."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from headway.operators.history import END, START, type2_history
from headway.operators.snapshots import version_table
from headway.plans import vehicles


def _ts(v):
    return None if v is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=v)


def model(feeds: dict, tracked_idx: list[int]) -> set:
    """feeds: {feed: {version: [(key, attrs), ...]}} with attrs a tuple; first row per key wins.

    Returns {(feed, key, attrs, start, end)} following the rules of the history module.
    """
    out = set()
    for feed, snaps in feeds.items():
        open_rows: dict = {}
        for v in sorted(snaps):
            present = {}
            for key, attrs in snaps[v]:
                present.setdefault(key, attrs)
            for key in list(open_rows):
                start, attrs = open_rows[key]
                if key not in present:
                    out.add((feed, key, attrs, start, v))
                    del open_rows[key]
                elif [present[key][i] for i in tracked_idx] != [attrs[i] for i in tracked_idx]:
                    out.add((feed, key, attrs, start, v))
                    open_rows[key] = (v, present[key])
                else:
                    open_rows[key] = (start, present[key])
            for key, attrs in present.items():
                if key not in open_rows:
                    open_rows[key] = (v, attrs)
        for key, (start, attrs) in open_rows.items():
            out.add((feed, key, attrs, start, None))
    return out


def run_history(spark, feeds: dict, tracked_idx: list[int], n_attrs: int = 2):
    rows, versions = [], []
    for feed, snaps in feeds.items():
        for v, entries in snaps.items():
            versions.append((feed, v))
            for pos, (key, attrs) in enumerate(entries):
                rows.append((feed, v, key[0], key[1], pos, *attrs))
    attr_names = [f"a{i}" for i in range(n_attrs)]
    schema = "data_id STRING, version BIGINT, k1 STRING, k2 STRING, pos INT, " + ", ".join(
        f"{a} STRING" for a in attr_names)
    df = spark.createDataFrame(rows, schema)
    vt = version_table(spark.createDataFrame(versions, "data_id STRING, version BIGINT"))
    except_cols = [a for i, a in enumerate(attr_names) if i not in tracked_idx]
    out = type2_history(
        df, vt, key_cols=["k1", "k2"], attr_cols=attr_names, except_cols=except_cols,
        prefer=-F.col("pos"))
    got = set()
    for r in out.collect():
        got.add((r.data_id, (r.k1, r.k2), tuple(r[a] for a in attr_names), r[START], r[END]))
    expected = {(f, k, a, _ts(s), _ts(e)) for f, k, a, s, e in model(feeds, tracked_idx)}
    return got, expected


def test_reappearing_key(spark):
    # x at 10 and 20, y at 30, absent at 40, y again at 50
    k = ("T1", "V1")
    feeds = {"f": {10: [(k, ("x", "1"))], 20: [(k, ("x", "2"))], 30: [(k, ("y", "3"))],
                   40: [(("T2", "V2"), ("z", "4"))], 50: [(k, ("y", "5"))]}}
    got, expected = run_history(spark, feeds, tracked_idx=[0])
    assert got == expected
    mine = {(a[0], s, e) for f, key, a, s, e in got if key == k}
    assert mine == {("x", _ts(10), _ts(30)), ("y", _ts(30), _ts(40)), ("y", _ts(50), None)}


def test_empty_version_closes_everything_and_nulls_match(spark):
    feeds = {"f": {1: [((None, "V1"), ("a", "b")), ((None, None), ("c", "d"))],
                   2: [],
                   3: [((None, "V1"), ("a", "b")), ((None, None), ("c", "d"))],
                   4: [((None, "V1"), ("a", "b")), ((None, None), (None, "d"))]}}
    got, expected = run_history(spark, feeds, tracked_idx=[0, 1])
    assert got == expected
    assert len(got) == 5


def test_duplicate_key_without_preference_raises(spark):
    df = spark.createDataFrame(
        [("f", 1, "k", "a"), ("f", 1, "k", "b")], "data_id STRING, version BIGINT, k STRING, a STRING")
    vt = version_table(df.select("data_id", "version"))
    out = type2_history(df, vt, key_cols=["k"], attr_cols=["a"])
    with pytest.raises(Exception, match="twice in one version"):
        out.collect()


def test_random_feeds_match_model(spark):
    rng = random.Random(7)
    feeds = {}
    for f in range(25):
        snaps = {}
        versions = sorted(rng.sample(range(1, 500), rng.randint(1, 12)))
        for v in versions:
            entries = []
            for _ in range(rng.randint(0, 6)):
                key = (rng.choice(["T1", "T2", None]), rng.choice(["V1", "V2", None]))
                attrs = (rng.choice(["p", "q", None]), rng.choice(["1", "2", "3"]))
                entries.append((key, attrs))
            snaps[v] = entries
        feeds[f"feed{f}"] = snaps
    for tracked in ([0, 1], [0]):
        got, expected = run_history(spark, feeds, tracked_idx=tracked)
        assert got == expected


def _vehicle_model(spark, tables_dir, tracked):
    """Flat rows of valid versions collected and pushed through the Python model."""
    rows, versions = vehicles.valid_vehicle_rows(spark, tables_dir)
    feeds: dict = {}
    for v in versions.collect():
        feeds.setdefault(v.data_id, {})[v.version] = []
    cols = ["entity_id", "snapshot_ts", "position_update_ts", "vehicle_latitude", "vehicle_longitude"]
    collected = rows.select("data_id", "version", "trip_id", "vehicle_id", *cols).collect()

    def rank(r):
        # Greatest (position time, entity id, lat, lon) first, nulls lowest.
        return tuple((x is not None, x if x is not None else 0) for x in
                     (r.position_update_ts, r.entity_id, r.vehicle_latitude, r.vehicle_longitude))

    for r in sorted(collected, key=rank, reverse=True):
        feeds[r.data_id][r.version].append(((r.trip_id, r.vehicle_id), tuple(r[c] for c in cols)))
    idx = [cols.index(c) for c in tracked]
    return {(f, k, a, _ts(s), _ts(e)) for f, k, a, s, e in model(feeds, idx)}, cols


@pytest.mark.parametrize("track, tracked", [
    ("all", ["entity_id", "snapshot_ts", "position_update_ts", "vehicle_latitude", "vehicle_longitude"]),
    ("position", ["vehicle_latitude", "vehicle_longitude"]),
])
def test_vehicle_history_matches_model(spark, sf001, track, tracked):
    expected, cols = _vehicle_model(spark, sf001, tracked)
    out = vehicles.vehicle_history(spark, sf001, track).collect()
    got = {(r.data_id, (r.trip_id, r.vehicle_id), tuple(r[c] for c in cols), r[START], r[END]) for r in out}
    assert len(out) == len(got)
    assert got == expected


def test_history_laws(spark, sf001):
    assert vehicles.history_integrity_check(spark, sf001).count() == 0
    history = vehicles.vehicle_position_history(spark, sf001)
    # As of every version, the history equals that version's deduplicated rows.
    rows, versions = vehicles.valid_vehicle_rows(spark, sf001)
    for v in versions.select("data_id", "version").orderBy("version").limit(4).collect():
        t = _ts(v.version)
        at = history.where((F.col("data_id") == v.data_id) & (F.col(START) <= F.lit(t))
                           & (F.col(END).isNull() | (F.lit(t) < F.col(END))))
        keys_hist = {(r.trip_id, r.vehicle_id) for r in at.collect()}
        keys_snap = {(r.trip_id, r.vehicle_id) for r in rows.where(
            (F.col("data_id") == v.data_id) & (F.col("version") == v.version)).collect()}
        assert keys_hist == keys_snap


def test_integrity_check_reports_each_planted_violation(spark):
    from headway.operators.history import integrity_violations

    at = [dt.datetime(2024, 1, 1, h) for h in range(8)]
    rows = [
        ("ok", at[0], at[1]), ("ok", at[1], None),
        ("overlaps", at[0], at[3]), ("overlaps", at[1], at[4]), ("overlaps", at[2], at[5]),
        ("empty", at[2], at[2]),
        ("open", at[0], None), ("open", at[1], None),
    ]
    history = spark.createDataFrame(rows, f"key STRING, {START} TIMESTAMP, {END} TIMESTAMP")
    found = sorted(tuple(r) for r in integrity_violations(history, ["key"]).collect())
    assert found == [("empty", "empty_interval"), ("open", "multiple_open"), ("open", "overlap"), ("overlaps", "overlap"), ("overlaps", "overlap")]
