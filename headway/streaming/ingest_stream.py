"""The live ingest as a Structured Streaming query over landed polls.

Landed poll files are read as a stream.  Each micro-batch is appended to the
ingest table once, under its batch id, so a replayed batch after a crash
replaces its own files and a restart writes nothing twice.
:func:`changed_blob_stream` is the consecutive blob-id test alone, on narrow
rows, with its state in the query checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from headway.operators import ingest as ing
from headway.sources.ingest_table import BATCH_COLUMN, append_ingest, reject_day, rejected_on, write_batch, write_rejects

STATE_SCHEMA = "last_blob_id STRING, last_poll_seq BIGINT"

LAST_POLL_SCHEMA = "data_id STRING, poll_seq BIGINT, blob_id STRING"


POLL_SCHEMA = (
    "poll_id BIGINT, data_id STRING, poll_seq BIGINT, polled_at TIMESTAMP, meta_status INT, "
    "meta_body STRING, status INT, content BINARY, error STRING"
)


def keep_changed(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per feed: keep successful polls whose blob id differs from the previous successful poll's.

    Failed polls (``ok`` false, when the column is present) pass through
    untouched and leave the state alone.  Successful polls at or below the
    stored ``poll_seq`` are ignored (already seen, or a copy), so replays and
    copies never emit twice.
    """
    batch = pd.concat(list(frames), ignore_index=True)
    failed = batch[~batch["ok"].astype(bool)] if "ok" in batch.columns else batch.iloc[0:0]
    if "ok" in batch.columns:
        batch = batch[batch["ok"].astype(bool)]
    if not failed.empty:
        yield failed
    last_blob, last_seq = (state.get if state.exists else (None, None))
    batch = batch.sort_values("poll_seq", kind="stable").drop_duplicates("poll_seq", keep="first")
    if last_seq is not None:
        batch = batch[batch["poll_seq"] > last_seq]
    if batch.empty:
        return
    previous = batch["blob_id"].shift(1)
    previous.iloc[0] = last_blob
    kept = batch[previous.isna() | (batch["blob_id"] != previous)]
    state.update((batch["blob_id"].iloc[-1], int(batch["poll_seq"].iloc[-1])))
    if not kept.empty:
        yield kept


def changed_blob_stream(successful: DataFrame) -> DataFrame:
    """Streaming form of :func:`headway.operators.ingest.changed_blobs` over successful polls."""
    schema: StructType = successful.schema
    return successful.groupBy("data_id").applyInPandasWithState(
        keep_changed, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


# Landed files per micro-batch: bounds the rows one feed brings into the
# per-feed state step when a backlog is replayed (a poll cycle lands one file).
FILES_PER_BATCH = 64


def read_polls_stream(spark: SparkSession, landing: str, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
    """Landed poll files (Parquet, the ``feed_polls`` layout) as a stream, at most ``files_per_batch`` at a time."""
    reader = spark.readStream.schema(POLL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_changed_blobs(
    spark: SparkSession, landing: str, output: str, checkpoint: str,
    files_per_batch: int | None = FILES_PER_BATCH, trigger: dict | None = None,
) -> StreamingQuery:
    """Stream the consecutive blob-id dedup into ``output`` (one write per micro-batch)."""
    ok = ing.with_outcome(read_polls_stream(spark, landing, files_per_batch), with_json=False).where("ok")
    kept = changed_blob_stream(ok.select("poll_id", "data_id", "poll_seq", "blob_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, output, str(batch_id))

    return (kept.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def changed_since(successful: DataFrame, last: DataFrame | None) -> DataFrame:
    """:func:`headway.operators.ingest.changed_blobs` of a micro-batch, given each feed's last successful poll before it.

    Polls at or below the feed's last ``poll_seq`` are ignored, so copies that
    land again never count twice.
    """
    if last is None:
        return ing.changed_blobs(successful)
    known = last.select("data_id", F.col("poll_seq").alias("last_seq"))
    fresh = successful.join(known, "data_id", "left").where(
        F.col("last_seq").isNull() | (F.col("poll_seq") > F.col("last_seq"))).drop("last_seq")
    before = last.withColumn("poll_id", F.lit(None).cast("bigint"))
    return ing.changed_blobs(fresh.unionByName(before)).where("poll_id is not null")


def start_ingest(
    spark: SparkSession, landing: str, ingest_path: str, rejects_path: str, checkpoint: str,
    files_per_batch: int | None = None, trigger: dict | None = None, descriptor_set: bytes | None = None,
) -> StreamingQuery:
    """The continuous ingest: landed polls to ingest-table rows, with rejects, in one query.

    Each micro-batch takes the steps of the batch ingest: messages are parsed
    once for their outcome, the consecutive-blob test runs on narrow rows, and
    JSON is built for kept polls only.  The last successful poll of each feed
    is a small table beside the checkpoint, written after the micro-batch's
    records and rejects; a replayed micro-batch starts from the same table and
    rewrites its own files.  A failed poll that lands again is rejected once.

    The default trigger processes everything available and stops; pass
    ``{"processingTime": "10 seconds"}`` to run on the poll cadence.
    """

    def last_polls(batch_id: int) -> str:
        # Two folders in turn: a replay of this micro-batch still finds what the one before it left.
        return f"{checkpoint}/last_polls/{batch_id % 2}"

    def write(batch: DataFrame, batch_id: int) -> None:
        outcome = ing.narrow_outcome(batch, descriptor_set).persist()
        ok = outcome.where("ok").select("poll_id", "data_id", "poll_seq", "blob_id")
        last = spark.read.schema(LAST_POLL_SCHEMA).parquet(last_polls(batch_id - 1)) if batch_id else None
        contents = batch.select("poll_id", "content").join(changed_since(ok, last), "poll_id").dropDuplicates(["poll_id"])
        append_ingest(ing.records_of(contents, descriptor_set), ingest_path, str(batch_id))
        rejects = ing.rejects_of(outcome)
        if batch_id:
            # A poll that lands again carries its old time, so only rejects of these days can be the same.
            days = [row[0] for row in rejects.select(reject_day()).distinct().collect()]
            earlier = rejected_on(spark, rejects_path, days).where(F.col(BATCH_COLUMN) != str(batch_id))
            rejects = rejects.join(earlier.select("poll_id"), "poll_id", "left_anti")
        write_rejects(rejects, rejects_path, str(batch_id))
        seen = ok.drop("poll_id") if last is None else ok.drop("poll_id").unionByName(last)
        newest = seen.groupBy("data_id").agg(F.max(F.struct("poll_seq", "blob_id")).alias("p"))
        newest.select("data_id", "p.*").write.mode("overwrite").parquet(last_polls(batch_id))
        outcome.unpersist()

    return (read_polls_stream(spark, landing, files_per_batch).writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())
