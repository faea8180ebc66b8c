"""The live poller against feeds served from files, followed by the ingest stream.

Feed documents, blob ids and messages below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

from pyspark.sql import functions as F

from headway.functions.gtfs_realtime import feed_message_class
from headway.sources.ingest_table import read_ingest
from headway.streaming.backoff import DUE_SCHEMA, Pauses, next_due
from headway.streaming.ingest_stream import POLL_SCHEMA, start_ingest
from headway.streaming.poller import landed_glob, start_poller


def feed_bytes(ts: int) -> bytes:
    m = feed_message_class()()
    m.header.gtfs_realtime_version = "2.0"
    m.header.timestamp = ts
    e = m.entity.add()
    e.id = "T1"
    e.vehicle.vehicle.id = "V1"
    return m.SerializeToString()


def publish(root: str, data_id: str, blob_id: str | None, ts: int) -> None:
    os.makedirs(os.path.join(root, data_id, "files"), exist_ok=True)
    with open(os.path.join(root, data_id, "meta.json"), "w") as fh:
        json.dump({"id": data_id, "blobId": blob_id}, fh)
    if blob_id:
        with open(os.path.join(root, data_id, "files", blob_id), "wb") as fh:
            fh.write(feed_bytes(ts))


def test_poll_cycles_land_and_ingest_changed_blobs(spark, tmp_path):
    server = str(tmp_path / "server")
    feeds = [("good-0001", True), ("gone-0002", False)]     # the second feed's metadata never exists
    catalog = spark.createDataFrame(
        [(d, f"file://{server}/{d}/meta.json", f"file://{server}/{d}/files/{{blob_id}}") for d, _ in feeds],
        "data_id STRING, metadata_url STRING, blob_url_template STRING")
    landing, chk = str(tmp_path / "landing"), str(tmp_path / "chk")
    cycles = [("b-1", 100), ("b-1", 100), ("b-2", 130), ("b-1", 160)]
    for blob, ts in cycles:
        publish(server, "good-0001", blob, ts)
        start_poller(spark, catalog, landing, chk).awaitTermination()

    landed = spark.read.parquet(landed_glob(landing))
    assert landed.count() == 2 * len(cycles)
    good = landed.where(F.col("data_id") == "good-0001").orderBy("poll_seq").collect()
    assert [r.poll_seq for r in good] == [0, 1, 2, 3]
    assert all(r.meta_status == 200 and r.status == 200 and r.content for r in good)
    gone = landed.where(F.col("data_id") == "gone-0002").collect()
    assert all(r.meta_status is None and r.error and r.content is None for r in gone)

    ingest, rejects = str(tmp_path / "ingest"), str(tmp_path / "rejects")
    start_ingest(spark, landed_glob(landing), ingest, rejects, str(tmp_path / "chk-ingest")).awaitTermination()
    rows = sorted((r.blob_id, r.update_ts.timestamp()) for r in read_ingest(spark, ingest).collect())
    # b-1, b-1, b-2, b-1 writes b-1, b-2, b-1
    assert [b for b, _ in rows] == ["b-1", "b-1", "b-2"]
    assert spark.read.parquet(rejects).count() == len(cycles)


def test_failing_feeds_wait_while_others_are_asked(spark, tmp_path):
    server, landing, chk = (str(tmp_path / name) for name in ("server", "landing", "chk"))
    catalog = spark.createDataFrame(
        [(d, f"file://{server}/{d}/meta.json", f"file://{server}/{d}/files/{{blob_id}}") for d in ("good-0001", "gone-0002")],
        "data_id STRING, metadata_url STRING, blob_url_template STRING")
    publish(server, "good-0001", "b-1", 100)
    asked = []
    for number in range(3):
        start_poller(spark, catalog, landing, chk, pauses=Pauses(3600, 3600)).awaitTermination()
        asked.append(sorted(r.data_id for r in spark.read.parquet(f"{landing}/batch-{number:012d}").collect()))
    assert asked == [["gone-0002", "good-0001"], ["good-0001"], ["good-0001"]]


def test_pauses_double_and_end_with_an_answer(spark):
    pauses, start = Pauses(20, 600), dt.datetime(2026, 3, 8, 9, tzinfo=dt.timezone.utc)
    due = spark.createDataFrame([("calm-0003", 2, start)], DUE_SCHEMA)
    found = []
    for number in range(8):
        ok = number == 6
        poll = (1, "made-0001", number, start, 200, '{"blobId":"b"}', 200 if ok else 500, feed_bytes(1) if ok else None, None)
        due = spark.createDataFrame(next_due(spark.createDataFrame([poll], POLL_SCHEMA), due, pauses).collect(), DUE_SCHEMA)
        rows = {r.data_id: (r.failures, r.wait) for r in due.select("data_id", "failures", (F.unix_seconds("due_at") - int(start.timestamp())).alias("wait")).collect()}
        assert rows["calm-0003"] == (2, 0)
        found.append(rows["made-0001"])
        assert rows["made-0001"][1] == pauses.after(rows["made-0001"][0])
    assert found == [(1, 20), (2, 40), (3, 80), (4, 160), (5, 320), (6, 600), (0, 0), (1, 20)]
