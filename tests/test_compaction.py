"""Merging the ingest table's files never changes its rows, wherever a run stops."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.plans import polls
from headway.sources.ingest_table import IngestTable, read_ingest


def _records(spark, feeds, batch, rows=3):
    values = [(batch * 100 + i % 2, f, f"b{i % 2}", f'{{"n": {i % 2}, "of": "{f}", "x": 1.50}}') for f in feeds for i in range(rows)]
    df = spark.createDataFrame(values, "ts long, data_id string, blob_id string, json string")
    return df.select(F.timestamp_seconds("ts").alias("update_ts"), "data_id", "blob_id", F.parse_json("json").alias("payload"))


def _held(table):
    return Counter(tuple(r) for r in table.read().select(F.unix_seconds("update_ts"), "data_id", "blob_id", F.to_json("payload")).collect())


def _files(table):
    return dict(table.files().groupBy("data_id").count().collect())


@pytest.fixture
def table(spark, tmp_path):
    made = IngestTable(spark, str(tmp_path / "ingest"))
    for batch in range(3):
        made.append(_records(spark, ["a", "b"] if batch else ["a"], batch).repartition(2), f"day-{batch}")
    return made


def test_rows_stay_and_files_become_one(spark, table):
    rows, before = _held(table), _files(table)
    table.compact()
    assert _held(table) == rows and before["a"] > 2 and _files(table) == {"a": 1, "b": 1}
    stored = sorted(table.files().select("file").collect())
    table.compact()
    assert sorted(table.files().select("file").collect()) == stored
    # Replaced files are gone; later batches are read along, and merged in turn.
    assert sum(len(f) for *_, f in os.walk(table.path + "/data_id=a")) <= 4
    table.append(_records(spark, ["b", "c"], 7).coalesce(1), "day-7")
    rows += Counter(tuple(r) for r in _records(spark, ["b", "c"], 7).select(
        F.unix_seconds("update_ts"), "data_id", "blob_id", F.to_json("payload")).collect())
    assert _held(table) == rows and _files(table) == {"a": 1, "b": 2, "c": 1}
    table.compact()
    assert _held(table) == rows and _files(table) == {"a": 1, "b": 1, "c": 1}


@pytest.mark.parametrize("step", ["_merge", "_commit", "_delete_replaced"])
@pytest.mark.parametrize("done", [False, True])
def test_a_run_may_stop_anywhere(spark, table, monkeypatch, step, done):
    rows = _held(table)
    original = getattr(IngestTable, step)

    def stops(self, *args):
        if done:
            original(self, *args)
        raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(IngestTable, step, stops)
        with pytest.raises(InterruptedError):
            table.compact()
    assert _held(table) == rows
    again = IngestTable(spark, table.path)  # another process: it did not write these files
    again.compact()
    assert _held(again) == rows and _files(again) == {"a": 1, "b": 1}
    assert again.replaced().count() == (0 if step == "_delete_replaced" and done else 5)


def test_large_feeds_keep_full_files(spark, table):
    rows = _held(table)
    size = table.files().agg(F.max("bytes")).first()[0]
    table.compact(target_bytes=size * 3)
    first = _files(table)
    assert _held(table) == rows and 1 < first["a"] < 6
    table.compact(target_bytes=size * 3)
    assert _files(table) == first


def test_job_keeps_the_ingested_rows(spark, sf001, tmp_path):
    summary = {r.data_id: r for r in polls.compact_ingest_table(spark, sf001, str(tmp_path)).collect()}
    columns = ["data_id", "blob_id", F.to_json("payload")]
    ingested = polls.ingest_feeds(spark, sf001).select(*columns).collect()
    assert Counter(map(tuple, read_ingest(spark, str(tmp_path / "ingest")).select(*columns).collect())) == Counter(map(tuple, ingested))
    counts = Counter(r.data_id for r in ingested)
    assert {d: r.rows for d, r in summary.items()} == counts
    assert all(r.files_after == 1 <= r.files_before for r in summary.values())
    assert max(r.files_before for r in summary.values()) > 1
