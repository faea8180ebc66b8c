"""An archive of published feed messages: each blob is kept once, however many polls name it.

Blobs are filed by feed, and by blob id within a feed's files, so a lookup
reads one feed's folder and there only the row groups that may hold the id.
Every run writes a folder of its own, which counts from the moment Spark marks
it complete: a run that dies leaves nothing that a reader sees, and stored
blobs are never written again.  One process at a time may add to an archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import ingest as ing
from headway.operators.copies import drop_copies
from headway.sources.fetch import fetch_blobs
from headway.sources.ingest_table import hadoop_path
from headway.sources.tables import materialize

BLOB_KEY = ["data_id", "blob_id"]
ARCHIVE_DDL = "blob_id STRING, poll_seq BIGINT, poll_id BIGINT, content BINARY, data_id STRING"


class BlobArchive:
    """The archive below ``path``; ``poll_seq`` and ``poll_id`` tell which poll brought a blob."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        """All stored blobs: ``data_id, blob_id, poll_seq, poll_id, content``."""
        pattern, fs = hadoop_path(self.spark, self.path, "run-*", "_SUCCESS")
        runs = [str(marker.getPath().getParent()) for marker in fs.globStatus(pattern) or []]
        stored = self.spark.read.schema(ARCHIVE_DDL).parquet(*runs) if runs else self.spark.createDataFrame([], ARCHIVE_DDL)
        return stored.select(*BLOB_KEY, "poll_seq", "poll_id", "content")

    def missing(self, polls: DataFrame) -> DataFrame:
        """The polls that name a blob which is not stored."""
        return polls.where("blob_id is not null").join(self.read().select(*BLOB_KEY), BLOB_KEY, "left_anti")

    def _write(self, blobs: DataFrame) -> None:
        # Rebalanced by size: one file for a small feed, several for a large one.
        (blobs.select("blob_id", "poll_seq", "poll_id", "content", "data_id").hint("rebalance", "data_id")
            .sortWithinPartitions("data_id", "blob_id")
            .write.partitionBy("data_id").parquet(f"{self.path}/run-{uuid.uuid4().hex}"))

    def store(self, polls: DataFrame) -> None:
        """Keep the content of landed polls: of each blob not yet stored, the first that is successful and not empty.

        Successful means as in the ingest: every stage passed, decoding
        included.  Polls go by ``poll_seq``, then ``poll_id``.
        """
        waiting = self.missing(polls.withColumn("blob_id", ing.resolve_blob_id()).where(F.octet_length("content") > 0))
        good = ing.narrow_outcome(waiting).where("ok")
        first = good.groupBy(*BLOB_KEY).agg(F.min(F.struct("poll_seq", "poll_id")).alias("first")).select(*BLOB_KEY, "first.*")
        chosen = materialize(first, "archived_polls")
        self._write(drop_copies(polls.select("poll_id", "content").join(chosen, "poll_id"), ["poll_id"]))

    def download(self, resolved: DataFrame, catalog: DataFrame, **fetch_options) -> None:
        """Download each blob that ``resolved`` polls name and that is not stored, once.

        ``resolved`` has ``data_id, blob_id, poll_seq, poll_id``; options go to
        :func:`headway.sources.fetch.fetch_urls`.  What fails, is empty or
        can't be decoded is not stored, so the next run asks for it again.
        """
        wanted = self.missing(resolved).groupBy(*BLOB_KEY).agg(F.min(F.struct("poll_seq", "poll_id")).alias("first"))
        fetched = fetch_blobs(wanted.select(*BLOB_KEY, "first.*"), catalog, **fetch_options)
        brought = fetched.where(~ing.download_failed() & (F.octet_length("content") > 0))
        decoded = ing.decode_feed(brought.withColumn("message", F.col("content")), with_json=False).where("decoded")
        self._write(decoded.withColumnRenamed("message", "content"))
