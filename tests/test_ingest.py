"""Poll-ingest steps on small landed polls built here, including the odd cases.

All poll rows, blob ids and message contents below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from headway.functions.gtfs_realtime import feed_message_class
from headway.operators import ingest as ing
from headway.plans.polls import ingest_records

POLL_SCHEMA = ("poll_id BIGINT, data_id STRING, poll_seq BIGINT, polled_at TIMESTAMP, meta_status INT, "
               "meta_body STRING, status INT, content BINARY, error STRING")


def message(ts: int | None = 1704067200, lat: float = 51.0447, with_header: bool = True) -> bytes:
    cls = feed_message_class()
    m = cls()
    if with_header:
        m.header.gtfs_realtime_version = "2.0"
        if ts is not None:
            m.header.timestamp = ts
    e = m.entity.add()
    e.id = "T1"
    e.vehicle.position.latitude = lat
    e.vehicle.position.longitude = -114.25
    e.vehicle.timestamp = 1704067190
    e.vehicle.trip.trip_id = "T1"
    e.vehicle.vehicle.id = "V1"
    return m.SerializeToString()


def poll(pid, seq, blob, content, data_id="abcd-1234", meta_status=200, status=200, error=None, body=None):
    meta = body if body is not None else (json.dumps({"blobId": blob}) if blob is not None else "{}")
    return (pid, data_id, seq, dt.datetime(2024, 1, 1, 0, 0, seq), meta_status, meta, status, content, error)


@pytest.mark.parametrize("status, body, expected", [
    (200, '{"blobId": "Abc-1"}', "Abc-1"),
    (200, '{"blobId": " spaced "}', " spaced "),
    (200, "{}", None),
    (200, '{"blobId": null}', None),
    (200, '{"blobId": 12}', None),
    (200, '{"blobId": "x"', None),
    (200, "<html>oops</html>", None),
    (200, '{"blobId": "x"} <html>', None),
    (200, '{"blobId": "x"}, {"blobId": "y"}', None),
    (200, ' {"blobId": "x"}\n', "x"),
    (200, '["x"]', None),
    (503, '{"blobId": "x"}', None),
    (None, None, None),
])
def test_resolve_blob_id(spark, status, body, expected):
    df = spark.createDataFrame([(status, body)], "meta_status INT, meta_body STRING")
    assert df.select(ing.resolve_blob_id().alias("b")).first().b == expected


def test_decode_shapes_and_failures(spark):
    rows = [(1, message()), (2, b""), (3, b"<html>oops</html>"), (4, message()[:-7]), (5, None)]
    df = spark.createDataFrame(rows, "poll_id BIGINT, content BINARY")
    out = {r.poll_id: r for r in ing.decode_feed(df).collect()}
    assert out[1].decoded and out[1].header_timestamp == 1704067200 and out[1].entity_count == 1
    decoded = json.loads(out[1].json)
    # float32 printed in its shortest form, 64-bit integers as strings, camelCase names
    assert decoded["entity"][0]["vehicle"]["position"]["latitude"] == 51.0447
    assert decoded["header"]["timestamp"] == "1704067200"
    assert decoded["entity"][0]["vehicle"]["trip"]["tripId"] == "T1"
    assert out[2].decoded and out[2].json == "{}" and out[2].header_timestamp is None
    assert out[3].decoded is False and out[3].json is None
    assert out[4].decoded is False
    assert out[5].decoded is None


def test_failure_stages(spark):
    rows = [
        poll(1, 1, "A", message()),
        poll(2, 2, "A", message(), meta_status=503),
        poll(3, 3, None, message()),
        poll(4, 4, "A", None, status=None, error="ReadTimeout"),
        poll(5, 5, "A", b"<html/>"),
        poll(6, 6, "A", b""),
        poll(7, 7, "A", message(), status=404),
    ]
    out = {r.poll_id: r.stage for r in ing.with_outcome(spark.createDataFrame(rows, POLL_SCHEMA)).collect()}
    assert out == {1: None, 2: "metadata", 3: "blob_id", 4: "download", 5: "decode", 6: None, 7: "download"}


def _kept(spark, rows, bucket_width=ing.SEQ_BUCKET_WIDTH):
    ok = ing.with_outcome(spark.createDataFrame(rows, POLL_SCHEMA)).where("ok")
    return [(r.poll_seq, r.blob_id) for r in ing.changed_blobs(ok, bucket_width).orderBy("poll_seq").collect()]


def test_consecutive_not_global_dedup(spark):
    rows = [poll(i, i, b, message()) for i, b in enumerate(["A", "A", "B", "A"])]
    assert _kept(spark, rows) == [(0, "A"), (2, "B"), (3, "A")]
    # The same across ordering buckets of width 1 (every poll its own bucket).
    assert _kept(spark, rows, bucket_width=1) == [(0, "A"), (2, "B"), (3, "A")]


def test_failed_poll_is_invisible_and_copies_count_once(spark):
    rows = [poll(0, 0, "A", message()), poll(1, 1, "X", b"<html/>"), poll(2, 2, "A", message()),
            poll(3, 3, "a", message()), poll(3, 3, "a", message())]
    assert _kept(spark, rows) == [(0, "A"), (3, "a")]


def test_headerless_message_counts_as_previous_but_writes_nothing(spark):
    rows = [poll(0, 0, "A", message()), poll(1, 1, "X", message(with_header=False)),
            poll(2, 2, "A", message()), poll(3, 3, "Z", message(ts=0))]
    records, rejects = ingest_records(spark.createDataFrame(rows, POLL_SCHEMA))
    got = sorted((r.blob_id, r.update_ts) for r in records.collect())
    assert got == [("A", dt.datetime(2024, 1, 1)), ("A", dt.datetime(2024, 1, 1)), ("Z", dt.datetime(1970, 1, 1))]
    assert rejects.count() == 0


def test_tag_provenance_and_envelope(spark):
    rows = [poll(0, 0, "A", message()), poll(1, 1, "B", b"")]
    ok = ing.with_outcome(spark.createDataFrame(rows, POLL_SCHEMA)).where("ok")
    tagged = {r.poll_id: r.tagged_json for r in ing.tag_provenance(ok).collect()}
    assert tagged[1] == '{"blob_id": "B", "data_id": "abcd-1234"}'
    full = json.loads(tagged[0])
    assert list(full)[-2:] == ["blob_id", "data_id"] and full["blob_id"] == "A"
    # Exactly the text of the message JSON with the two keys appended.
    from google.protobuf import json_format

    parsed = feed_message_class()()
    parsed.ParseFromString(message())
    appended = json_format.MessageToDict(parsed)
    appended["blob_id"], appended["data_id"] = "A", "abcd-1234"
    assert tagged[0] == json.dumps(appended)
    assert tagged[0].startswith('{"header": {"gtfsRealtimeVersion": "2.0"')
    env = ing.ingest_envelope(ing.tag_provenance(ok)).collect()
    assert len(env) == 1 and env[0].update_micros == 1704067200 * 1_000_000


def test_missing_data_id_becomes_unknown(spark):
    df = spark.createDataFrame([('{"header": {"timestamp": "5"}}',)], "tagged_json STRING")
    row = ing.ingest_envelope(df).first()
    assert row["__payload_data_id"] == "<unknown>"
    assert row.update_ts == dt.datetime(1970, 1, 1, 0, 0, 5)


def test_one_feed_failing_does_not_stop_others(spark):
    rows = [poll(0, 0, "A", message(), data_id="good-0001"),
            poll(1, 0, "A", b"<html/>", data_id="bad0-0001"),
            poll(2, 1, "B", None, data_id="bad0-0001", status=None, error="ConnectTimeout")]
    records, rejects = ingest_records(spark.createDataFrame(rows, POLL_SCHEMA))
    assert [r.data_id for r in records.collect()] == ["good-0001"]
    assert sorted(r.stage for r in rejects.collect()) == ["decode", "download"]
    assert records.select(F.col("payload").isNotNull()).first()[0]


def test_feed_ingest_lag_matches_brute_force(spark, tmp_path):
    from headway.plans.polls import feed_ingest_lag

    rows = [
        poll(0, 0, "A", message(ts=1704067200)),
        poll(1, 5, "B", message(ts=1704067100)),
        poll(2, 9, "C", message(ts=None)),                   # header without timestamp: skipped
        poll(3, 12, "D", b"<html/>"),                        # undecodable: skipped
        poll(4, 20, "E", message(ts=1704060000), data_id="wxyz-0001"),
    ]
    df = spark.createDataFrame(rows, POLL_SCHEMA)
    df.write.parquet(str(tmp_path / "feed_polls.parquet"))
    out = {r.data_id: r for r in feed_ingest_lag(spark, str(tmp_path)).collect()}
    # polled_at is 2024-01-01 00:00:<seq> UTC = 1704067200 + seq
    lags = {"abcd-1234": [1704067200 + 0 - 1704067200, 1704067200 + 5 - 1704067100],
            "wxyz-0001": [1704067200 + 20 - 1704060000]}
    for feed, values in lags.items():
        assert out[feed].polls == len(values)
        assert out[feed].max_lag_s == max(values)
        assert out[feed].mean_lag_s == sum(values) / len(values)
        assert out[feed].p95_lag_s == max(values)
        assert out[feed].day == dt.date(2024, 1, 1)


def test_fast_json_equals_protobuf_json_format():
    from google.protobuf import json_format

    from headway.functions.gtfs_realtime import message_to_dict

    m = feed_message_class()()
    m.header.timestamp = 2**63 + 5          # past the signed 64-bit range: still a string
    e = m.entity.add()
    e.id = "é-1"
    e.vehicle.position.latitude = float("nan")
    e.vehicle.position.longitude = 0.1
    e.vehicle.position.odometer = 0.1
    e.vehicle.current_status = 0             # set to the default value: still printed
    e.trip_update.trip.schedule_relationship = 3
    e.trip_update.stop_time_update.add().arrival.time = -5
    a = e.alert.active_period.add()
    a.start = 1
    assert message_to_dict(m) == json_format.MessageToDict(m)


def test_changed_blobs_random_feeds_match_model(spark):
    import random

    rng = random.Random(5)
    rows, expected = [], set()
    pid = 0
    for f in range(20):
        feed = f"feed-{f:04d}"
        seqs = sorted(rng.sample(range(0, 200), rng.randint(1, 25)))
        previous = None
        for seq in seqs:
            ok = rng.random() > 0.2
            blob = rng.choice(["A", "B", "a"])
            copies = 2 if rng.random() < 0.1 else 1
            for _ in range(copies):
                rows.append((pid, feed, seq, blob, ok))
            if ok and blob != previous:
                expected.add((pid, feed, seq, blob))
            if ok:
                previous = blob
            pid += 1
    df = spark.createDataFrame(rows, "poll_id BIGINT, data_id STRING, poll_seq BIGINT, blob_id STRING, ok BOOLEAN")
    successful = df.where("ok").drop("ok")
    for width in (1, 3, 50, ing.SEQ_BUCKET_WIDTH):
        got = ing.changed_blobs(successful, width).collect()
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def _field(number: int, payload: bytes) -> bytes:
    """A length-delimited protobuf field, written byte by byte."""
    tag = number << 3 | 2
    head = bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    return head + bytes([len(payload)]) + payload


def test_details_images_shapes_and_stops_stay_in_the_message(spark):
    text = lambda s: _field(1, _field(1, s))
    alert = _field(15, _field(1, _field(1, b"img") + _field(2, b"image/png"))) + _field(17, text(b"why")) + _field(18, text(b"what"))
    entities = [
        _field(1, b"a") + _field(5, alert),
        _field(1, b"b") + _field(6, _field(1, b"shape")),
        _field(1, b"c") + _field(7, _field(1, b"stop")),
        _field(1, b"d") + _field(8, _field(1, _field(1, b"trip"))),
    ]
    content = b"".join(_field(2, e) for e in entities)
    row = ing.decode_feed(spark.createDataFrame([(1, content)], "poll_id BIGINT, content BINARY")).first()
    a, b, c, d = json.loads(row.json)["entity"]
    assert a["alert"] == {
        "image": {"localizedImage": [{"url": "img", "mediaType": "image/png"}]},
        "causeDetail": {"translation": [{"text": "why"}]}, "effectDetail": {"translation": [{"text": "what"}]}}
    assert b["shape"] == {"shapeId": "shape"} and c["stop"] == {"stopId": "stop"}
    assert d["tripModifications"] == {"selectedTrips": [{"tripIds": ["trip"]}]}


def test_decoded_messages_leave_in_small_batches(monkeypatch):
    """A task never holds the JSON of all messages that it reads at once."""
    import pyarrow as pa

    def message(i):
        m = feed_message_class()()
        m.header.timestamp = i
        for k in range(20):
            m.entity.add(id=f"{i}-{k}")
        return m.SerializeToString()

    contents = [message(i) if i % 7 else None for i in range(300)] + [b"no message, made up for the test"]
    batch = pa.RecordBatch.from_pydict({"poll_id": list(range(301)), "content": contents})
    whole = pa.Table.from_batches(ing._decode_batches(None, None, True)(iter([batch])))
    monkeypatch.setattr(ing, "DECODE_BATCH_BYTES", 4000)
    monkeypatch.setattr(ing, "DECODE_CACHE_BYTES", 2000)
    small = list(ing._decode_batches(None, None, True)(iter([batch])))
    assert pa.Table.from_batches(small).combine_chunks().equals(whole.combine_chunks())
    assert max(sum(len(t or "") for t in b.column("json").to_pylist()) for b in small) < 5000
