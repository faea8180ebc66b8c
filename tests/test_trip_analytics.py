"""Trip-update analytics against plain Python over the collected flat rows."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import pytest

from headway.operators import flatten as fl
from headway.operators.snapshots import valid_snapshots
from headway.plans import alerts_trips
from headway.sources.tables import read_snapshots


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_prediction_accuracy_by_horizon(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    rows = fl.flatten_trip_updates(
        valid_snapshots(read_snapshots(spark, tables_dir, "trip")), with_positions=True).collect()
    by_stop = defaultdict(list)
    for r in rows:
        if r.arrival_time is not None:
            by_stop[(r.data_id, r.trip_id, r.stop_sequence)].append(r)
    buckets = defaultdict(list)
    for stop_rows in by_stop.values():
        final = max(stop_rows, key=lambda r: (r.version, -r.entity_pos, -r.stop_pos))
        for r in stop_rows:
            horizon = final.arrival_time - r.version
            if r.version < final.version and horizon >= 0:
                buckets[(r.data_id, horizon // 300 * 5)].append(r.arrival_time - final.arrival_time)
    expected = {}
    for key, errors in buckets.items():
        absolute = sorted(abs(e) for e in errors)
        p90 = absolute[math.ceil(0.9 * len(absolute)) - 1]
        expected[key] = (len(errors), round(sum(absolute) / len(errors), 6), p90,
                         round(sum(e < 0 for e in errors) / len(errors), 6))
    got = {(r.data_id, r.horizon_min): (r.predictions, round(r.mean_abs_error_s, 6), r.p90_abs_error_s,
                                        round(r.early_share, 6))
           for r in alerts_trips.prediction_accuracy_by_horizon(spark, tables_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("dataset", ["sf0.1"])
def test_alert_coverage_counts_visits_and_covered_ones(spark, data_dir, dataset):
    import datetime as dt

    tables_dir = os.path.join(data_dir, dataset)
    visits = {(r.data_id, r.version, r.trip_id, r.stop_sequence)
              for r in alerts_trips.flatten_trip_updates(spark, tables_dir).collect()}
    covered = {(r.data_id, r.version, r.trip_id, r.stop_sequence)
               for r in alerts_trips.alerted_stop_visits(spark, tables_dir).collect()}
    agency = {r.data_id: r.agency_id for r in spark.read.parquet(
        os.path.join(tables_dir, "feed_catalog.parquet")).collect()}
    expected = defaultdict(lambda: [0, 0])
    for v in visits:
        k = (agency[v[0]], dt.date(1970, 1, 1) + dt.timedelta(days=v[1] // 86_400))
        expected[k][0] += 1
        expected[k][1] += v in covered
    got = {(r.agency_id, r.day): [r.visits, r.alerted_visits] for r in
           alerts_trips.alert_coverage(spark, tables_dir).collect()}
    assert got == dict(expected)


def test_prediction_accuracy_on_built_snapshots(spark, tmp_path):
    # Made-up trip updates: one stop predicted at three versions, one late prediction left out.
    def snap(version, arrival):
        stop = ((str(arrival),), None, "SCHEDULED", "S1", 5)
        trip = ("R1", "SCHEDULED", "T1")
        return (f"/landing/trip-0001/{version}.json", f"{version}.json", None,
                ("2.0", "FULL_DATASET", str(version)), [("T1", (trip, [stop]))])

    schema = (
        "path STRING, file_name STRING, modified_at TIMESTAMP, "
        "header STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>, "
        "entity ARRAY<STRUCT<id: STRING, tripUpdate: STRUCT<"
        "trip: STRUCT<routeId: STRING, scheduleRelationship: STRING, tripId: STRING>, "
        "stopTimeUpdate: ARRAY<STRUCT<arrival: STRUCT<time: STRING>, departure: STRUCT<time: STRING>, "
        "scheduleRelationship: STRING, stopId: STRING, stopSequence: BIGINT>>>>>")
    rows = [snap(1000, 2000), snap(1400, 2100), snap(1800, 2200)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "trip_snapshots.parquet"))
    got = {r.horizon_min: (r.predictions, r.mean_abs_error_s, r.p90_abs_error_s, r.early_share)
           for r in alerts_trips.prediction_accuracy_by_horizon(spark, str(tmp_path)).collect()}
    # Final arrival 2200 (version 1800).  Version 1000: horizon 1200 s (20 min), error -200;
    # version 1400: horizon 800 s (bucket 10 min), error -100.
    assert got == {20: (1, 200.0, 200, 1.0), 10: (1, 100.0, 100, 1.0)}

    # More predictions than one task should hold are dealt to more tasks, with the same result.
    dealt = alerts_trips.prediction_accuracy_by_horizon(spark, str(tmp_path), per_task=1)
    assert re.search(r"RepartitionByExpression \[.*\], 3\b", dealt._jdf.queryExecution().optimizedPlan().toString())
    assert {r.horizon_min: (r.predictions, r.mean_abs_error_s, r.p90_abs_error_s, r.early_share)
            for r in dealt.collect()} == got
