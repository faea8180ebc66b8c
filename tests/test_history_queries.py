"""Histories, logs and estimates over archived snapshots against plain Python over the same files."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from headway.functions.gtfs_realtime import feed_message_class
from headway.operators.snapshots import valid_snapshots
from headway.plans import alerts_trips, polls, vehicles
from headway.sources.ingest_table import append_ingest, read_ingest
from headway.sources.tables import read_snapshots
from tests.test_history import model

DATASETS = pytest.mark.parametrize("dataset", ["sf0.01", "odd"])


def versions(spark, tables_dir, kind):
    """{feed: {version: entities}} of the valid snapshot files."""
    out = defaultdict(dict)
    for r in valid_snapshots(read_snapshots(spark, tables_dir, kind)).select("data_id", "version", "entity").collect():
        out[r.data_id].setdefault(r.version, []).extend(r.entity)
    return out


def integer(text):
    return int(text) if text is not None and text.strip().lstrip("+-").isdigit() else None


def instant(version):
    return None if version is None else dt.datetime.fromtimestamp(version, dt.timezone.utc).replace(tzinfo=None)


def collected(df):
    return Counter(tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) and v.tzinfo else v for v in r) for r in df.collect())


def epochs(df, *columns):
    return df.withColumns({c: F.unix_seconds(c) for c in columns})


@DATASETS
def test_alert_history(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)

    def english(alert):
        texts = (alert and alert.headerText and alert.headerText.translation) or []
        return next((t.text for t in texts if t and t.language == "en"), None)

    feeds = {f: {v: [((e.id,), (e.alert,)) for e in es] for v, es in snaps.items()} for f, snaps in versions(spark, tables_dir, "alert").items()}
    expected = Counter(
        (f, key[0], len((a and a.activePeriod) or []), len((a and a.informedEntity) or []), english(a), start, end)
        for f, key, (a,), start, end in unhashed(feeds, [0]))
    assert collected(epochs(alerts_trips.alert_history(spark, tables_dir), "__START_AT", "__END_AT")) == expected


def unhashed(feeds, tracked):
    """The model's rows where attributes hold lists: they stand in for themselves by their text."""
    known = {}

    def stand_in(attrs):
        return known.setdefault(repr(attrs), attrs) and (repr(attrs),)

    texts = {f: {v: [(k, stand_in(a)) for k, a in rows] for v, rows in snaps.items()} for f, snaps in feeds.items()}
    return [(f, k, known[a[0]], s, e) for f, k, a, s, e in model(texts, tracked)]


@DATASETS
def test_trip_update_history(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)

    def stops(entities):
        for e in entities:
            for s in (e and e.tripUpdate and e.tripUpdate.stopTimeUpdate) or []:
                trip = e.tripUpdate.trip
                yield ((trip and trip.tripId, s.stopSequence),
                       (s.stopId, integer(s.arrival and s.arrival.time), integer(s.departure and s.departure.time), s.scheduleRelationship))

    feeds = {f: {v: list(stops(es)) for v, es in snaps.items()} for f, snaps in versions(spark, tables_dir, "trip").items()}
    expected = Counter((f, *k, *a, s, e) for f, k, a, s, e in model(feeds, [0, 1, 2, 3]))
    assert collected(epochs(alerts_trips.trip_update_history(spark, tables_dir), "__START_AT", "__END_AT")) == expected


def flat_versions(spark, tables_dir):
    """{feed: {version: flat vehicle rows}}, with an entry for empty versions too."""
    out = {f: {v: [] for v in snaps} for f, snaps in versions(spark, tables_dir, "vehicle").items()}
    rows = vehicles._distinct_vehicle_rows(spark, tables_dir)
    for r in rows.collect():
        out[r.data_id][r.version].append(r)
    return out


def nulls_first(*values):
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


@DATASETS
def test_vehicle_jobs(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    flat = flat_versions(spark, tables_dir)

    # One history row per vehicle; trip and entity ids change without opening a row.
    def by_vehicle(rows):
        order = sorted(rows, key=lambda r: nulls_first(r.position_update_ts, r.trip_id, r.entity_id, r.vehicle_latitude, r.vehicle_longitude), reverse=True)
        return [((r.vehicle_id,), (r.trip_id, r.entity_id, r.snapshot_ts, r.position_update_ts, r.vehicle_latitude, r.vehicle_longitude)) for r in order]

    feeds = {f: {v: by_vehicle(rows) for v, rows in snaps.items()} for f, snaps in flat.items()}
    expected = Counter((f, *k, *a, s, e) for f, k, a, s, e in model(feeds, [2, 3, 4, 5]))
    assert collected(epochs(vehicles.scd2_history(spark, tables_dir), "__START_AT", "__END_AT")) == expected

    # Positions by vehicle and trip in each version, for the change log and the state at an instant.
    def positions(rows):
        order = sorted(rows, key=lambda r: nulls_first(r.position_update_ts, r.entity_id, r.vehicle_latitude, r.vehicle_longitude))
        return {(r.trip_id, r.vehicle_id): (r.vehicle_latitude, r.vehicle_longitude) for r in order}

    log = Counter()
    latest = max(v for snaps in flat.values() for v in snaps)
    for f, snaps in flat.items():
        before = {}
        for v in sorted(snaps):
            now = positions(snaps[v])
            log.update((f, *k, v, "delete") for k in before.keys() - now.keys())
            log.update((f, *k, v, "insert") for k in now.keys() - before.keys())
            log.update((f, *k, v, "update") for k in now.keys() & before.keys() if now[k] != before[k])
            before = now
    assert collected(vehicles.history_change_log(spark, tables_dir)) == log
    for t in (latest, latest - 3 * 86_400):
        at = dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        state = Counter()
        for f, snaps in flat.items():
            seen = [v for v in snaps if v <= t]
            if seen:
                state.update((f, *k, *p) for k, p in positions(snaps[max(seen)]).items())
        given = vehicles.history_as_of(spark, tables_dir, None if t == latest else at).drop("__START_AT")
        assert collected(given) == state

    # Estimates: distinct vehicles within 5%, quantiles within 1% of their rank.
    ages, seen = defaultdict(list), defaultdict(lambda: (set(), set()))
    for f, snaps in flat.items():
        for rows in snaps.values():
            for r in rows:
                if r.header_epoch is not None:
                    day = dt.datetime.fromtimestamp(r.header_epoch, dt.timezone.utc).date()
                    for ids, value in zip(seen[f, day], (r.vehicle_id, r.trip_id)):
                        ids.update([value] if value is not None else [])
                    if r.position_epoch is not None:
                        ages[f].append(r.header_epoch - r.position_epoch)
    estimates = {(r.data_id, r.day): (r.vehicles, r.trips) for r in vehicles.approx_distinct_vehicles(spark, tables_dir).collect()}
    assert estimates.keys() == seen.keys()
    for key, exact in seen.items():
        assert all(abs(e - len(ids)) <= max(1, 0.05 * len(ids)) for e, ids in zip(estimates[key], exact))
    quantiles = {r.data_id: (r.p50, r.p95) for r in vehicles.approx_age_quantiles(spark, tables_dir).collect()}
    assert quantiles.keys() == ages.keys()
    for f, values in ages.items():
        for q, share in zip(quantiles[f], (0.5, 0.95)):
            below, up_to, slack = sum(a < q for a in values), sum(a <= q for a in values), 0.01 * len(values) + 1
            assert below - slack <= share * len(values) <= up_to + slack


@DATASETS
def test_messages_with_a_header_time(spark, data_dir, dataset):
    tables_dir = os.path.join(data_dir, dataset)
    decoded = {r.poll_id for r in polls.decode_feed(spark, tables_dir).where("decoded").collect()}
    expected = Counter()
    for r in spark.read.parquet(os.path.join(tables_dir, "feed_polls.parquet")).select("poll_id", "data_id", "content").dropDuplicates(["poll_id"]).collect():
        if r.poll_id in decoded:
            message = feed_message_class()()
            message.MergeFromString(bytes(r.content))
            expected[r.poll_id, r.data_id, message.HasField("header") and message.header.HasField("timestamp")] += 1
    assert collected(polls.require_header(spark, tables_dir)) == expected


def test_appended_batches_survive_retries_and_failures(spark, data_dir, tmp_path):
    tables_dir, target = os.path.join(data_dir, "sf0.01"), str(tmp_path / "run")
    columns = ["update_ts", "data_id", "blob_id", F.to_json("payload")]
    expected = collected(polls.ingest_envelope(spark, tables_dir).select(*columns))
    for _ in range(2):
        assert collected(polls.append_ingest(spark, tables_dir, target).select(*columns)) == expected
    table = f"{target}/ingest"
    broken = read_ingest(spark, table).withColumn("blob_id", F.when(F.rand(1) < 0.9, F.col("blob_id")).otherwise(F.raise_error(F.lit("made-up failure")).cast("string")))
    with pytest.raises(Exception, match="made-up failure"):
        append_ingest(broken, table, "batch-1")
    assert collected(read_ingest(spark, table).select(*columns)) == expected
