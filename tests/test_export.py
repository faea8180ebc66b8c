"""Exported snapshot files hold the ingested messages, and writing again changes nothing."""

from __future__ import annotations

import json
import os

import pytest

from headway.plans import polls
from headway.schemas import snapshot_schema
from headway.sources.snapshot_files import read_landing_files, write_landing_files


def _stats(root):
    return {os.path.join(d, f): (os.stat(os.path.join(d, f)).st_ino, os.stat(os.path.join(d, f)).st_ctime_ns)
            for d, _, files in os.walk(root) for f in files}


def test_files_hold_the_ingested_messages(spark, sf001, tmp_path):
    base = str(tmp_path / "storage")
    out = {r.path: r for r in polls.export_snapshot_files(spark, sf001, base).collect()}
    order = {(r.data_id, r.blob_id): r.poll_seq for r in polls.changed_blobs(spark, sf001).orderBy("poll_seq").collect()}
    expected = {}
    for r in polls.ingest_feeds(spark, sf001).selectExpr("data_id", "blob_id", "to_json(payload) AS text").collect():
        message = json.loads(r.text)
        path = f"/landing/{r.data_id}/{message['header']['timestamp']}.json"
        if path not in expected or order[r.data_id, r.blob_id] > order[r.data_id, expected[path]["blob_id"]]:
            expected[path] = message
    assert set(out) == set(expected) and len(out) > 10
    for path, message in expected.items():
        with open(base + path, encoding="utf-8") as fh:
            lines = fh.read().splitlines()
        assert len(lines) == 1 and json.loads(lines[0]) == message
        r = out[path]
        assert (r.data_id, r.version, r.blob_id, r.entities) == (
            path.split("/")[2], int(message["header"]["timestamp"]), message["blob_id"], len(message.get("entity", [])))
    # The fixed layouts read the files as any other snapshot file.
    vehicles = next(p for p, m in expected.items() if any("vehicle" in e for e in m.get("entity", [])))
    read = spark.read.schema(snapshot_schema("vehicle")).json(base + vehicles).first()
    assert [e.id for e in read.entity] == [e.get("id") for e in expected[vehicles]["entity"]]
    before = _stats(tmp_path)
    polls.export_snapshot_files(spark, sf001, base)
    assert _stats(tmp_path) == before


def test_a_failed_write_leaves_whole_files_only(spark, tmp_path):
    base = str(tmp_path / "storage")
    files = [(f"/landing/f/{i}.json", "x" * 100_000 + str(i)) for i in range(20)]
    rows = spark.createDataFrame(files, "path string, text string")
    with pytest.raises(Exception, match="leaves the landing area"):
        write_landing_files(rows.union(spark.createDataFrame([("/../out.json", "y")], rows.schema)).coalesce(1), base)
    assert all(r.text == dict(files)[r.path] for r in read_landing_files(spark, base).collect())
    write_landing_files(rows, f"file://{base}/")
    assert {r.path: r.text for r in read_landing_files(spark, base).collect()} == dict(files)
    assert os.listdir(tmp_path) == ["storage"]
    write_landing_files(spark.createDataFrame([("/landing/f/3.json", "é")], rows.schema), base)
    assert {r.path: r.text for r in read_landing_files(spark, base).collect()} == dict(files) | {"/landing/f/3.json": "é"}
