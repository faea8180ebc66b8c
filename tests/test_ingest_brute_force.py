"""The batch ingest over landed polls equals a plain Python walk through the polls."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from google.protobuf import json_format
from pyspark.sql import functions as F

from headway.functions.gtfs_realtime import feed_message_class
from headway.plans import polls


def brute_force(path: str):
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (poll_id) poll_id, data_id, poll_seq, meta_status, meta_body, status, content, error "
        f"FROM read_parquet('{path}')").fetchall()
    message_class = feed_message_class()
    by_feed: dict = {}
    for poll_id, data_id, seq, meta_status, meta_body, status, content, error in rows:
        by_feed.setdefault(data_id, []).append((seq, meta_status, meta_body, status, content, error))
    out = set()
    for data_id, feed_polls in by_feed.items():
        previous = None
        for seq, meta_status, meta_body, status, content, error in sorted(feed_polls, key=lambda p: p[0]):
            try:
                body = json.loads(meta_body) if meta_status == 200 and meta_body is not None else None
            except ValueError:
                body = None
            blob = body.get("blobId") if isinstance(body, dict) else None
            if not isinstance(blob, str) or status != 200 or error is not None or content is None:
                continue
            message = message_class()
            try:
                message.ParseFromString(bytes(content))
            except Exception:
                continue
            if blob == previous:
                continue
            previous = blob
            payload = json_format.MessageToDict(message)
            ts = payload.get("header", {}).get("timestamp")
            if ts is None:
                continue
            payload["blob_id"], payload["data_id"] = blob, data_id
            update_ts = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=int(ts))
            out.add((update_ts, data_id, blob, json.dumps(payload, sort_keys=True)))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_ingest_feeds_equals_brute_force(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    expected = brute_force(os.path.join(tables_dir, "feed_polls.parquet"))
    got_rows = polls.ingest_feeds(spark, tables_dir).select(
        "update_ts", "data_id", "blob_id", F.to_json("payload").alias("p")).collect()
    got = {(r.update_ts, r.data_id, r.blob_id, json.dumps(json.loads(r.p), sort_keys=True)) for r in got_rows}
    assert len(got_rows) == len(got)
    assert got == expected


def poll_walk(path: str):
    """Per distinct poll: (data_id, day, seq, polled_at, stage, blob) by the plain rules."""
    rows = duckdb.sql(
        f"SELECT DISTINCT ON (poll_id) poll_id, data_id, poll_seq, polled_at, meta_status, meta_body, status, "
        f"content, error FROM read_parquet('{path}')").fetchall()
    message_class = feed_message_class()
    out = []
    for poll_id, data_id, seq, polled_at, meta_status, meta_body, status, content, error in rows:
        try:
            body = json.loads(meta_body) if meta_body is not None else None
        except ValueError:
            body = None
        blob = body.get("blobId") if isinstance(body, dict) else None
        if meta_status != 200:
            stage = "metadata"
        elif not isinstance(blob, str):
            stage = "blob_id"
        elif error is not None or status != 200 or content is None:
            stage = "download"
        else:
            try:
                message_class().ParseFromString(bytes(content))
                stage = "ok"
            except Exception:
                stage = "decode"
        out.append((data_id, polled_at.astimezone(dt.timezone.utc), seq, stage, blob))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_poll_outcomes_and_change_rate_equal_brute_force(spark, data_dir, dataset):
    from collections import Counter

    tables_dir = os.path.join(data_dir, dataset)
    walk = poll_walk(os.path.join(tables_dir, "feed_polls.parquet"))
    outcomes = Counter((d, t.date(), stage) for d, t, _, stage, _ in walk)
    got = {(r.data_id, r.day, r.stage): r.polls for r in polls.poll_outcomes(spark, tables_dir).collect()}
    assert got == dict(outcomes)

    rates = {}
    for feed in {d for d, *_ in walk}:
        ok = sorted((seq, t, blob) for d, t, seq, stage, blob in walk if d == feed and stage == "ok")
        kept = [(t, b) for i, (seq, t, b) in enumerate(ok) if i == 0 or ok[i - 1][2] != b]
        gaps = sorted(int((kept[i][0] - kept[i - 1][0]).total_seconds()) for i in range(1, len(kept)))
        median = gaps[(len(gaps) - 1) // 2] if gaps else None
        rates[feed] = (len(ok), len(kept), len(kept) / len(ok) if ok else None, median)
    got = {r.data_id: (r.successful, r.changes, r.ratio, r.median_gap_s)
           for r in polls.blob_change_rate(spark, tables_dir).collect()}
    assert got == rates


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_feed_outages_equal_brute_force(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    walk = poll_walk(os.path.join(tables_dir, "feed_polls.parquet"))
    expected = set()
    for feed in {d for d, *_ in walk}:
        ok = sorted((seq, t) for d, t, seq, stage, _ in walk if d == feed and stage == "ok")
        for (_, a), (_, b) in zip(ok, ok[1:]):
            gap = int(b.timestamp()) - int(a.timestamp())
            if gap > 300:
                expected.add((feed, a.replace(tzinfo=None), b.replace(tzinfo=None), gap))
    got = {(r.data_id, r.last_ok_at, r.next_ok_at, r.gap_s) for r in polls.feed_outages(spark, tables_dir).collect()}
    assert got == expected


def test_payload_positions_equal_flattened_brute_force(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    catalog = duckdb.sql(
        f"SELECT data_id FROM read_parquet('{os.path.join(tables_dir, 'feed_catalog.parquet')}') "
        f"WHERE feed_name = 'vehicle_positions'").fetchall()
    vehicle_feeds = {r[0] for r in catalog}

    def local(epoch):
        if epoch is None:
            return None
        from zoneinfo import ZoneInfo

        instant = dt.datetime.fromtimestamp(int(epoch), tz=dt.timezone.utc)
        return instant.astimezone(ZoneInfo("America/Edmonton")).replace(tzinfo=None)

    expected = []
    for _, data_id, blob, payload in brute_force(os.path.join(tables_dir, "feed_polls.parquet")):
        if data_id not in vehicle_feeds:
            continue
        message = json.loads(payload)
        for e in message.get("entity", []):
            v = e.get("vehicle", {})
            expected.append((
                data_id, blob, e.get("id"), v.get("trip", {}).get("tripId"), v.get("vehicle", {}).get("id"),
                local(message["header"].get("timestamp")), local(v.get("timestamp")),
                v.get("position", {}).get("latitude"), v.get("position", {}).get("longitude"),
            ))
    got = [tuple(r) for r in polls.payload_to_positions(spark, tables_dir).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
