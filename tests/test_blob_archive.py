"""The blob archive against plain Python over the same polls, and what later runs may not change."""

import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from headway.plans import polls
from headway.sources.blob_archive import BlobArchive


def expected(spark, tables_dir):
    landed = spark.read.parquet(os.path.join(tables_dir, "feed_polls.parquet"))
    content = {r.poll_id: r.content for r in landed.select("poll_id", "content").collect()}
    ok = {r.poll_id for r in polls.outcomes(spark, tables_dir).where("ok").select("poll_id").collect()}
    naming = defaultdict(list)
    for r in polls.resolve_blob(spark, tables_dir).where("blob_id is not null").collect():
        naming[r.data_id, r.blob_id].append((r.poll_seq, r.poll_id))
    out = set()
    for (data_id, blob_id), named in naming.items():
        downloads, stored = 0, None
        for _, poll_id in sorted(named):
            downloads += 1
            if poll_id in ok and content[poll_id]:
                stored = content[poll_id]
                break
        out.add((data_id, blob_id, len(named), downloads, stored and len(stored), stored and hashlib.sha256(stored).hexdigest()))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_each_blob_is_kept_once(spark, data_dir, tmp_path, dataset):
    tables_dir, target = os.path.join(data_dir, dataset), str(tmp_path / "blobs")
    want = expected(spark, tables_dir)
    assert len(want) > 10
    for _ in range(2):
        got = polls.blob_archive(spark, tables_dir, target).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert BlobArchive(spark, target).read().count() == sum(w[4] is not None for w in want)


def test_stored_content_stays_and_unfinished_runs_are_not_seen(spark, data_dir, tmp_path):
    landed = spark.read.parquet(os.path.join(data_dir, "sf0.01", "feed_polls.parquet"))
    archive = BlobArchive(spark, str(tmp_path / "blobs"))
    archive.store(landed)
    before = {tuple(r) for r in archive.read().collect()}
    some_other = landed.where("length(content) > 100 and status = 200").select("content").first()[0]
    archive.store(landed.withColumn("content", F.lit(some_other)).withColumn("poll_seq", F.col("poll_seq") - 1_000_000))
    after = {tuple(r) for r in archive.read().collect()}
    assert before <= after and len({r[:2] for r in after}) == len(after)
    # A run that was ended before it was complete: its files are there, the marker is not.
    archive.store(landed.where("false"))
    half = tmp_path / "blobs" / "run-ended"
    spark.createDataFrame([("b", 1, 1, bytearray(b"x"), "f")], "blob_id string, poll_seq long, poll_id long, content binary, data_id string") \
        .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("data_id").parquet(str(half))
    assert not (half / "_SUCCESS").exists() and {tuple(r) for r in archive.read().collect()} == after


def test_download_asks_for_each_missing_blob_once(spark, data_dir, tmp_path):
    message = bytes(spark.read.parquet(os.path.join(data_dir, "sf0.01", "feed_polls.parquet")).join(
        polls.outcomes(spark, os.path.join(data_dir, "sf0.01")).where("ok").select("poll_id"), "poll_id").select("content").first()[0])
    asked = tmp_path / "asked"
    asked.mkdir()

    def transport(url, timeout):  # made-up publisher: one blob is missing, all others bring the same message
        import uuid

        (asked / f"{url.rsplit('/', 1)[1]}-{uuid.uuid4().hex}").touch()
        return (404, b"") if url.endswith("gone") else (200, message)

    feeds = spark.createDataFrame([("abcd-1234", "http://feeds.example/{blob_id}")], "data_id string, blob_url_template string")
    named = spark.createDataFrame([("abcd-1234", b, i, i) for i, b in enumerate(["a", "a", "b", "gone", "a", None, "gone"])],
                                  "data_id string, blob_id string, poll_seq long, poll_id long")
    archive = BlobArchive(spark, str(tmp_path / "blobs"))
    for _ in range(2):
        archive.download(named, feeds, transport=transport)
    assert sorted(f.name.split("-")[0] for f in asked.iterdir()) == ["a", "b", "gone", "gone"]
    assert sorted((r.blob_id, r.poll_id, bytes(r.content)) for r in archive.read().collect()) == [("a", 0, message), ("b", 2, message)]
