"""Snapshot files: listing with hidden-looking names, verdicts, the bronze stream, windowed counts.

File names, feeds and contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from headway.operators.snapshots import snapshot_verdicts
from headway.sources import snapshot_files
from headway.streaming.active_vehicles import active_vehicles, late_files, start_active_vehicles


def vehicle_file(ts, vehicles):
    return json.dumps({
        "header": {"gtfsRealtimeVersion": "2.0", "timestamp": None if ts is None else str(ts)},
        "entity": [{"id": v, "vehicle": {"vehicle": {"id": v}, "timestamp": str(ts)}} for v in vehicles],
    })


def land(root, path, body, mtime):
    target = root + path
    os.makedirs(os.path.dirname(target), exist_ok=True)
    with open(target, "w") as fh:
        fh.write(body)
    os.utime(target, (mtime, mtime))


def test_listing_keeps_underscore_names(spark, tmp_path):
    root = str(tmp_path)
    land(root, "/landing/abcd-0001/100.json", vehicle_file(100, ["V1"]), 1_000)
    land(root, "/landing/abcd-0001/_notes.txt", "made-up note", 1_001)
    land(root, "/landing/efgh-0002/007.json", vehicle_file(7, []), 1_002)
    catalog = spark.createDataFrame(
        [("abcd-0001", "vehicle_positions"), ("efgh-0002", "trip_updates")], "data_id STRING, feed_name STRING")
    got = {tuple(r) for r in snapshot_files.list_snapshots(spark, root, catalog).collect()}
    assert got == {
        ("/landing/abcd-0001/100.json", "100.json", "abcd-0001", "vehicle"),
        ("/landing/abcd-0001/_notes.txt", "_notes.txt", "abcd-0001", "vehicle"),
        ("/landing/efgh-0002/007.json", "007.json", "efgh-0002", "trip"),
    }


def test_bronze_stream_reads_each_file_once(spark, tmp_path):
    root, bronze, chk = (str(tmp_path / p) for p in ("storage", "bronze", "chk"))
    land(root, "/landing/abcd-0001/100.json", vehicle_file(100, ["V1", "V2"]), 1_000)
    land(root, "/landing/abcd-0001/_notes.txt", "{oops", 1_001)
    snapshot_files.start_bronze_stream(spark, root, bronze, chk).awaitTermination()
    land(root, "/landing/abcd-0001/200.json", vehicle_file(200, []), 2_000)
    snapshot_files.start_bronze_stream(spark, root, bronze, chk).awaitTermination()
    snapshot_files.start_bronze_stream(spark, root, bronze, chk).awaitTermination()
    rows = {r.file_name: r for r in snapshot_files.read_bronze(spark, bronze).collect()}
    assert sorted(rows) == ["100.json", "200.json", "_notes.txt"]
    assert rows["_notes.txt"].header is None and rows["_notes.txt"].entity is None
    assert rows["200.json"].entity == [] and len(rows["100.json"].entity) == 2


def test_verdicts_and_late_flag(spark):
    landed = dt.datetime(2026, 3, 4)
    rows = [
        ("/landing/f/10.json", "10.json", landed, ("2.0", None, "10"), [("a",)]),
        ("/landing/f/10.json", "10.json", landed, ("2.0", None, "10"), [("a",)]),      # listed twice
        ("/landing/f/30.json", "30.json", landed + dt.timedelta(hours=1), ("2.0", None, "30"), []),
        ("/landing/f/20.json", "20.json", landed + dt.timedelta(hours=5), ("2.0", None, "20"), [("b",)]),
        ("/landing/f/40.json", "40.json", landed + dt.timedelta(hours=6), None, None),
        ("/landing/f/50.json", "50.json", landed + dt.timedelta(hours=7), ("2.0", None, "x"), [("c",)]),
        ("/landing/f/_notes.txt", "_notes.txt", landed, None, None),
    ]
    df = spark.createDataFrame(
        rows, "path STRING, file_name STRING, modified_at TIMESTAMP, "
              "header STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>, "
              "entity ARRAY<STRUCT<id: STRING>>")
    got = {r.path: (r.version, r.verdict, r.late) for r in snapshot_verdicts(df).collect()}
    assert got == {
        "/landing/f/10.json": (10, "valid", False),
        "/landing/f/30.json": (30, "empty", False),
        "/landing/f/20.json": (20, "valid", True),     # landed after version 30
        "/landing/f/40.json": (40, "corrupt", False),
        "/landing/f/50.json": (50, "no_timestamp", False),
        "/landing/f/_notes.txt": (None, "bad_name", False),
    }


def test_windowed_vehicles_drop_late_files_whatever_the_batches(spark, tmp_path):
    # Files in landing order; the 3rd is more than an hour behind the newest before it.
    files = [
        ("/landing/abcd-0001/1000.json", 1000, ["V1", "V2"]),
        ("/landing/abcd-0001/9000.json", 9000, ["V1"]),
        ("/landing/abcd-0001/1100.json", 1100, ["V3"]),          # late: 9000 - 1100 > 3600
        ("/landing/abcd-0001/9100.json", 9100, ["V2", None]),
        ("/landing/abcd-0001/6000.json", 6000, ["V4"]),          # 9100 - 6000 < 3600: kept
    ]
    results = []
    for cut in ([5], [1, 3, 5], [2, 4, 5]):
        base = tmp_path / f"run{len(results)}"
        root, state, chk = str(base / "s"), str(base / "state"), str(base / "chk")
        start = 0
        for end in cut:
            for i, (path, ts, vehicles) in enumerate(files[start:end], start=start):
                land(root, path, vehicle_file(ts, [v for v in vehicles if v]), 10_000 + i)
            start_active_vehicles(spark, root, state, chk).awaitTermination()
            start = end
        counts = {(r.window_start, r.vehicles) for r in active_vehicles(spark, state).collect()}
        late = {r.file_name for r in late_files(spark, state).collect()}
        results.append((counts, late))
    assert results[0] == results[1] == results[2]
    counts, late = results[0]
    epoch = dt.datetime(1970, 1, 1)
    assert late == {"1100.json"}
    assert counts == {
        (epoch + dt.timedelta(seconds=900), 2), (epoch + dt.timedelta(seconds=9000), 2),
        (epoch + dt.timedelta(seconds=6000), 1),
    }


def test_bronze_stream_reads_files_that_land_later_with_older_or_equal_times(spark, tmp_path):
    root, bronze, chk = (str(tmp_path / p) for p in ("storage", "bronze", "chk"))
    land(root, "/landing/abcd-0001/100.json", vehicle_file(100, ["V1"]), 5_000)
    snapshot_files.start_bronze_stream(spark, root, bronze, chk).awaitTermination()
    land(root, "/landing/abcd-0001/050.json", vehicle_file(50, ["V1"]), 1_000)
    land(root, "/landing/abcd-0001/101.json", vehicle_file(101, ["V1"]), 5_000)
    land(root, "/elsewhere/102.json", vehicle_file(102, ["V1"]), 2_000)
    os.rename(root + "/elsewhere/102.json", root + "/landing/abcd-0001/102.json")
    snapshot_files.start_bronze_stream(spark, root, bronze, chk).awaitTermination()
    names = sorted(r.file_name for r in snapshot_files.read_bronze(spark, bronze).collect())
    assert names == ["050.json", "100.json", "101.json", "102.json"]


def test_streams_read_only_the_chosen_feeds(spark, tmp_path):
    root, bronze, chk = (str(tmp_path / p) for p in ("storage", "bronze", "chk"))
    land(root, "/landing/abcd-0001/100.json", vehicle_file(100, ["V1"]), 1_000)
    alert = {"header": {"timestamp": "100"}, "entity": [{"id": "a1", "alert": {"activePeriod": []}}]}
    land(root, "/landing/efgh-0002/100.json", json.dumps(alert), 1_000)
    snapshot_files.start_bronze_stream(spark, root, bronze, chk, feeds=["abcd-0001"]).awaitTermination()
    assert [r.data_id for r in snapshot_files.read_bronze(spark, bronze).collect()] == ["abcd-0001"]
    snapshot_files.start_bronze_stream(
        spark, root, bronze + "-alerts", chk + "-alerts", kind="alert", feeds=["efgh-0002"]).awaitTermination()
    rows = snapshot_files.read_bronze(spark, bronze + "-alerts", "alert").collect()
    assert [(r.data_id, r.entity[0].id) for r in rows] == [("efgh-0002", "a1")]


def test_a_large_directory_is_read_in_small_batches(tmp_path, monkeypatch):
    from headway.sources import landing

    folder = tmp_path / "landing" / "f"
    folder.mkdir(parents=True)
    for i in range(50):
        (folder / f"{i}.json").write_text(str(i) * 500)
    monkeypatch.setattr(landing, "BATCH_BYTES", 5000)
    reader = landing.LandingFiles({"path": str(tmp_path)}).reader(None)
    batches = [b for part in reader.partitions() for b in reader.read(part)]
    assert max(b.num_rows for b in batches) <= 7
    assert {r["file_name"]: r["text"] for b in batches for r in b.to_pylist()} == {f"{i}.json": str(i) * 500 for i in range(50)}
