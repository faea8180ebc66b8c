"""The spatial join against comparing all pairs, and dwell times on made-up positions."""

from __future__ import annotations

import math
import random

import pytest

from headway.operators.places import EARTH_RADIUS_M, near_places
from headway.plans.stop_visits import observed_arrival_error, vehicle_dwell_at_stops


def _meters(a, b):
    (lat1, lon1), (lat2, lon2) = [[math.radians(x) for x in p] for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(h)))


@pytest.mark.parametrize("around", [(51.05, -114.07), (0.0, 180.0), (89.9996, 20.0), (-33.9, 0.0)])
def test_near_places_equals_all_pairs(spark, around):
    rng = random.Random(1)

    def somewhere():
        lat = min(90.0, around[0] + rng.uniform(-0.002, 0.002))
        lon = around[1] + rng.uniform(-0.002, 0.002) / max(1e-4, math.cos(math.radians(lat)))
        return lat, (lon + 180) % 360 - 180

    points = [(i, i % 2, *somewhere()) for i in range(150)] + [(900, 0, None, 1.0), (901, None, *around)]
    places = [(i, i % 2, *somewhere()) for i in range(60)] + [(900, 0, 1.0, None), (901, None, *around)]
    expected = {(p, q) for p, a, *x in points for q, b, *y in places
                if a is not None and a == b and None not in x + y and _meters(x, y) <= 50}
    found = near_places(
        spark.createDataFrame(points, "point int, side int, latitude double, longitude double"),
        spark.createDataFrame(places, "place int, side int, latitude double, longitude double"), 50.0, ["side"]).collect()
    assert len(found) == len(expected) > 20
    assert {(r.point, r.place) for r in found} == expected


HEADER = "header STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>"


@pytest.fixture
def recording(spark, tmp_path):
    """Writes a made-up recording of one agency: trips with their stops and arrivals, and vehicle reports."""
    from headway.schemas import TRIP_ENTITY_DDL, VEHICLE_ENTITY_DDL

    def write(version, trips, reports):
        header = ("2.0", "FULL_DATASET", str(version))
        entities = [(t, ((None, None, t), [((str(at),), None, None, s, n) for n, (s, at) in enumerate(stops)])) for t, stops in trips.items()]
        vehicles = [(t, ((lat, 0.0), str(at), (t,) if t else None, (v,))) for v, t, at, lat in reports]
        for name, ddl, entity in (("trip", TRIP_ENTITY_DDL, entities), ("vehicle", VEHICLE_ENTITY_DDL, vehicles)):
            rows = [(f"/bursts/{name}/{version}.json", f"{version}.json", None, header, entity)] * 2
            spark.createDataFrame(rows, f"path STRING, file_name STRING, modified_at TIMESTAMP, {HEADER}, entity ARRAY<{ddl}>").write.parquet(
                str(tmp_path / f"{name}_bursts.parquet"))
        spark.createDataFrame([("trip", 1), ("vehicle", 1)], "data_id string, agency_id long").write.parquet(str(tmp_path / "feed_catalog.parquet"))
        stops = [(10, 1, "A", 0.0, 0.0), (11, 1, "B", 0.01, 0.0), (12, 2, "A", 0.0, 0.0), (13, 1, "C", None, 0.0)]
        spark.createDataFrame(stops, "stop_key long, agency_id long, stop_id string, latitude double, longitude double").write.parquet(
            str(tmp_path / "stops.parquet"))
        return str(tmp_path)

    return write


def test_dwell_counts_time_at_announced_stops_only(spark, recording):
    trips = {"T1": [("A", 1000), ("C", 1)], "T2": [("A", 1000)], "T3": [("B", 1000)]}
    reports = [
        ("v1", "T1", 3500, 0.0), ("v1", "T1", 3620, 0.0001), ("v1", "T2", 3650, 0.0),  # a new trip from the same stop
        ("v1", "T2", 3700, 0.001), ("v1", "T2", 3710, 0.0),  # away for a moment: nothing on either side
        ("v2", "T3", 3500, 0.0), ("v2", "T3", 3530, 0.0),  # at a stop that its trip does not serve
        ("v3", "T1", 3600, 0.0), ("v3", "T1", 3901, 0.0), ("v3", "T1", 3911, 0.0),  # silent for too long, then 10 s
        ("v4", "T3", 3600, 0.0), ("v4", "T1", 3610, 0.0),  # the earlier trip does not call here
        ("v5", None, 3600, 0.0), ("v5", None, 3610, 0.0),
    ]
    out = vehicle_dwell_at_stops(spark, recording(3600, trips, reports)).collect()
    assert sorted((r.stop_key, r.agency_id, r.stop_id, r.hour.timestamp(), r.vehicles, r.dwell_s) for r in out) == [
        (10, 1, "A", 0.0, 1, 120), (10, 1, "A", 3600.0, 2, 40)]


def test_arrivals_need_an_earlier_report(spark, recording):
    trips = {"T1": [("A", 4000), ("B", 4500)], "T2": [("A", 4000)], "T3": [("B", 3950), ("A", 4400), ("B", 5000)]}
    reports = [
        ("v1", "T1", 3700, 0.005), ("v1", "T1", 3790, 0.0), ("v1", "T1", 3850, 0.0), ("v1", "T1", 4600, 0.01),
        ("v2", "T2", 3900, 0.0),  # first seen at the stop
        ("v3", "T3", 3800, 0.005), ("v3", "T3", 3900, 0.01), ("v3", "T3", 4460, 0.0),  # calls at B twice
    ]
    out = observed_arrival_error(spark, recording(3600, trips, reports)).collect()
    assert sorted((r.minutes_ahead, r.predictions, r.mean_error_s, r.mean_abs_error_s) for r in out) == [
        (3, 1, 210.0, 210.0), (14, 1, -60.0, 60.0), (16, 1, -100.0, 100.0)]
