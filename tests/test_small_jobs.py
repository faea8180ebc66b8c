"""Jobs over landed tables against plain Python over the collected rows."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest

from headway.plans import polls


def _version(name):
    first = name.split(".")[0]
    return int(first) if first.isdigit() else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def files(spark, tables_dir):
    """Vehicle snapshot files, once each: path -> row."""
    return {r.path: r for r in spark.read.parquet(os.path.join(tables_dir, "vehicle_snapshots.parquet")).collect()}


def _chosen(files, choose):
    """The files whose version ``choose`` picks among those of their feed."""
    versions = defaultdict(set)
    for path, r in files.items():
        if _version(r.file_name) is not None:
            versions[path.split("/")[-2]].add(_version(r.file_name))
    return [r for path, r in files.items()
            if _version(r.file_name) is not None and _version(r.file_name) == choose(versions[path.split("/")[-2]])]


def _ids(e):
    vehicle = e and e.vehicle
    return (e and e.id, vehicle and vehicle.trip and vehicle.trip.tripId, vehicle and vehicle.vehicle and vehicle.vehicle.id)


def test_rejects_and_successes_are_all_polls(spark, tables_dir, tmp_path):
    out = polls.drop_failed(spark, tables_dir, str(tmp_path / "rejects")).collect()
    landed = {r.poll_id: r for r in spark.read.parquet(os.path.join(tables_dir, "feed_polls.parquet")).collect()}
    assert sorted(r.poll_id for r in out) == sorted(landed)
    for r in out:
        poll, blob = landed[r.poll_id], None
        try:
            body = json.loads(poll.meta_body or "")
            blob = body.get("blobId") if isinstance(body, dict) else None
        except ValueError:
            pass
        early = ("metadata" if poll.meta_status != 200 else "blob_id" if not isinstance(blob, str)
                 else "download" if poll.error is not None or poll.status != 200 or poll.content is None else None)
        assert r.stage == early or (early is None and r.stage == "decode")
        assert r.ok == (r.stage is None)
    rejects = spark.read.parquet(str(tmp_path / "rejects")).select("poll_id", "stage").collect()
    assert sorted(map(tuple, rejects)) == sorted((r.poll_id, r.stage) for r in out if not r.ok)
