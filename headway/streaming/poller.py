"""The live poller: every tick, ask each feed for its current blob and land both responses.

A ``rate-micro-batch`` stream supplies the ticks (one micro-batch per
trigger, ``processingTime="10 seconds"`` for the usual cadence); the
micro-batch id is the poll sequence number, kept in the checkpoint across
restarts.  Each tick fetches every feed's metadata document and then its blob
on executors (one failing feed never stops the others), and lands the raw
responses in the ``feed_polls`` layout under ``<landing>/batch-<n>/``.  The
ingest stream (:mod:`headway.streaming.ingest_stream`) reads them from there;
landing first means nothing is lost when a later step fails, since blob ids
rotate and cannot be fetched again.  With ``pauses``, failing feeds are asked
again after growing pauses (:mod:`headway.streaming.backoff`).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.operators.ingest import resolve_blob_id
from headway.sources.catalog import blob_url_for
from headway.sources.fetch import fetch_urls
from headway.sources.ingest_table import hadoop_path
from headway.streaming.backoff import DUE_SCHEMA, Pauses, next_due

LANDED_COLUMNS = [
    "poll_id", "data_id", "poll_seq", "polled_at", "meta_status", "meta_body", "status", "content", "error",
]


def poll_feeds(
    catalog: DataFrame,
    poll_seq: int,
    transport: Callable | None = None,
    timeout_s: float = 10.0,
    tasks: int | None = None,
) -> DataFrame:
    """One poll of every catalog feed, as landed rows (``feed_polls`` layout).

    ``error`` holds the transport error of whichever request got no response;
    HTTP failures keep their status and body.
    """
    feeds = catalog.select("data_id", "metadata_url", "blob_url_template").withColumns({
        "poll_seq": F.lit(poll_seq).cast("bigint"),
        "polled_at": F.current_timestamp(),
    })
    meta = fetch_urls(feeds.withColumn("url", F.col("metadata_url")), timeout_s=timeout_s,
                      transport=transport, tasks=tasks)
    meta = meta.select(
        "data_id", "poll_seq", "polled_at", "blob_url_template",
        F.col("status").alias("meta_status"),
        F.when(F.col("content").isNotNull(), F.decode("content", "UTF-8")).alias("meta_body"),
        F.when(F.col("status").isNull(), F.col("error")).alias("meta_error"),
    ).withColumn("blob_id", resolve_blob_id("meta_status", "meta_body"))
    requests = meta.withColumn(
        "url", F.when(F.col("blob_id").isNotNull(), blob_url_for("blob_url_template", "blob_id")))
    blobs = fetch_urls(requests, timeout_s=timeout_s, transport=transport)
    return blobs.select(
        F.xxhash64("data_id", "poll_seq").alias("poll_id"),
        "data_id", "poll_seq", "polled_at", "meta_status", "meta_body",
        F.when(F.col("url").isNotNull(), F.col("status")).alias("status"),
        F.when(F.col("url").isNotNull() & (F.col("status") == 200), F.col("content")).alias("content"),
        F.coalesce("meta_error", F.when(F.col("url").isNotNull() & F.col("status").isNull(), F.col("error")))
        .alias("error"),
    )


def landed_batch_path(landing: str, poll_seq: int) -> str:
    return os.path.join(landing, f"batch-{poll_seq:012d}")


def landed_glob(landing: str) -> str:
    """Path pattern of all landed poll files, for the ingest stream."""
    return os.path.join(landing, "batch-*", "*.parquet")


def start_poller(
    spark: SparkSession,
    catalog: DataFrame,
    landing: str,
    checkpoint: str,
    trigger: dict | None = None,
    transport: Callable | None = None,
    timeout_s: float = 10.0,
    tasks: int | None = None,
    pauses: Pauses | None = None,
) -> StreamingQuery:
    """Poll every feed once per micro-batch and land the responses.

    The default trigger runs one poll cycle and stops (``availableNow``);
    ``{"processingTime": "10 seconds"}`` polls continuously.  A replayed
    micro-batch rewrites its own landing folder.  Feeds are asked at the same
    time, spread over ``tasks`` tasks if given, which suits large catalogs.
    With ``pauses``, a tick leaves out feeds that are not due yet; when each
    is due lies beside the checkpoint.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def due_times(batch_id: int) -> str:
        # Two folders in turn: a replay of this micro-batch still finds what the one before it left.
        return f"{checkpoint}/due_times/{batch_id % 2}"

    def due_before(batch_id: int) -> DataFrame:
        folder, fs = hadoop_path(spark, due_times(batch_id - 1))
        if batch_id and fs.exists(folder):
            return spark.read.schema(DUE_SCHEMA).parquet(str(folder))
        return spark.createDataFrame([], DUE_SCHEMA)  # the first cycle, or the first with pauses

    def poll(_: DataFrame, batch_id: int) -> None:
        feeds, landed_path = catalog, landed_batch_path(landing, batch_id)
        if pauses:
            due = due_before(batch_id)
            feeds = catalog.join(due.where(F.col("due_at") > F.current_timestamp()), "data_id", "left_anti")
        landed = poll_feeds(feeds, batch_id, transport=transport, timeout_s=timeout_s, tasks=tasks)
        landed.write.mode("overwrite").parquet(landed_path)
        if pauses:
            next_due(spark.read.schema(landed.schema).parquet(landed_path), due, pauses).write.mode("overwrite").parquet(due_times(batch_id))

    return (ticks.writeStream.foreachBatch(poll).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
