"""History filed by time against a look at every row."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from headway.operators.intervals import FiledHistory
from headway.plans import alerts_trips, vehicles

HISTORY = "data_id string, k int, __START_AT timestamp, __END_AT timestamp"


def test_lookups_equal_a_full_search(spark, tmp_path):
    rng = random.Random(4)
    origin = dt.datetime(1969, 12, 20, tzinfo=dt.timezone.utc)  # intervals on both sides of the epoch
    rows = []
    for k in range(3000):
        start = origin + dt.timedelta(seconds=rng.randint(0, 3_000_000))
        length = rng.choice([1, 60, 3600, 7200, 86_400, 1_000_000, None])
        rows.append((rng.choice("ab"), k, start, length and start + dt.timedelta(seconds=length)))
    filed = FiledHistory(spark, str(tmp_path / "filed"), cell_s=3600)
    filed.write(spark.createDataFrame(rows, HISTORY))
    instants = [r[2] for r in rows[:10]] + [r[3] for r in rows[:20] if r[3]] + [origin - dt.timedelta(days=1), origin + dt.timedelta(days=4000)]

    def covering(feed, t):
        return sorted(k for f, k, a, b in rows if f == feed and a <= t and (b is None or t < b))

    asked = spark.createDataFrame([(i, f, t) for i, t in enumerate(instants) for f in "ab"], "i int, data_id string, t timestamp")
    found = {(r.i, r.data_id): sorted(r.ks) for r in filed.at_each(asked, "t", ["data_id"]).groupBy("i", "data_id").agg(F.collect_list("k").alias("ks")).collect()}
    assert found == {(i, f): covering(f, t) for i, t in enumerate(instants) for f in "ab" if covering(f, t)}
    for t in (instants[0], instants[-1]):
        state = filed.as_of(t.isoformat())
        assert sorted(r.k for r in state.collect()) == sorted(covering("a", t) + covering("b", t))
        assert len(state.inputFiles()) > 0
        assert state.select(F.input_file_name()).distinct().count() <= 17  # one folder for each level at most


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fleets_at_alert_starts(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    history = vehicles.vehicle_history(spark, tables_dir).select(
        "data_id", "trip_id", "vehicle_id", "vehicle_latitude", "vehicle_longitude", "__START_AT", "__END_AT").collect()
    feeds = spark.read.parquet(os.path.join(tables_dir, "feed_catalog.parquet")).collect()
    agency = {f.data_id: f.agency_id for f in feeds}
    by_agency = {}
    for h in history:
        by_agency.setdefault(agency[h.data_id], []).append(h)
    expected = sorted((
        (a.data_id, a.alert_id, a.start_at, *h[:5], h[5])
        for a in alerts_trips.alert_active_periods(spark, tables_dir).where("start_at is not null").collect()
        for h in by_agency.get(agency[a.data_id], []) if h[5] <= a.start_at and (h[6] is None or a.start_at < h[6])), key=repr)
    assert expected
    assert sorted(map(tuple, vehicles.fleet_at_alert_start(spark, tables_dir).collect()), key=repr) == expected


def test_state_from_the_filed_history(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    filed = vehicles.file_history(spark, tables_dir)
    for instant in ("2026-03-06 18:00:00", "2026-03-10 00:00:00"):
        state = sorted(map(tuple, vehicles.history_as_of(spark, tables_dir, instant, filed).collect()), key=repr)
        assert state == sorted(map(tuple, vehicles.history_as_of(spark, tables_dir, instant).collect()), key=repr)
