"""Distinct vehicles reporting per feed in 5-minute windows of snapshot time, as a stream.

Snapshot files stream in landing order.  The event time of a file is its
header timestamp.  A file is late, and counted in a side table instead of the
windows, when its event time is more than the allowed delay behind the
largest event time of all files that landed before it.  That maximum is the
watermark; it is kept with the output and committed with each micro-batch,
and within a batch files are taken in landing order, so the result does not
depend on how the stream is cut into micro-batches or where it is restarted.

Tables under ``state`` (partitioned by micro-batch id, rewritten on replay):
``seen`` (distinct data_id, window_start, vehicle_id of kept files),
``late`` (late files) and ``marks`` (the watermark after each batch).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.time import epoch_to_instant
from headway.operators.ordered import max_before
from headway.schemas import snapshot_schema
from headway.sources.landing import register

BATCH = "batch"


def _marks(spark: SparkSession, state: str) -> DataFrame | None:
    try:
        return spark.read.schema(f"max_event TIMESTAMP, {BATCH} BIGINT").parquet(os.path.join(state, "marks"))
    except AnalysisException:
        return None


def _write(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def process_batch(
    files: DataFrame, batch_id: int, state: str, window_seconds: int = 300, delay_seconds: int = 3600,
) -> None:
    """Classify one micro-batch of snapshot files and record kept windows, late files and the watermark."""
    spark = files.sparkSession
    marks = _marks(spark, state)
    prior = None
    if marks is not None:
        prior = marks.where(F.col(BATCH) < batch_id).agg(F.max("max_event")).collect()[0][0]

    # Only narrow columns go through the ordered step; the entities join the kept files afterwards.
    events = files.select(
        "data_id", "file_name", "modified_at",
        epoch_to_instant("header.timestamp").alias("event_time"),
    ).where(F.col("event_time").isNotNull())
    # Largest event time among files that landed earlier in this batch (day buckets of landing time).
    bucket = F.floor(F.unix_seconds("modified_at") / 86_400)
    events = max_before(events, [], ["modified_at", "data_id", "file_name"], "event_time", bucket, "__earlier")
    watermark = F.greatest(F.col("__earlier"), F.lit(prior).cast("timestamp")) if prior is not None \
        else F.col("__earlier")
    late = F.coalesce(
        F.col("event_time") < watermark - F.make_interval(secs=F.lit(delay_seconds)), F.lit(False))
    classified = events.withColumn("late", late)

    window_start = F.timestamp_seconds(
        F.floor(F.unix_seconds("event_time") / window_seconds) * window_seconds)
    kept = classified.where(~F.col("late")).select("data_id", "file_name", "event_time")
    seen = files.select("data_id", "file_name", "entity").join(kept, ["data_id", "file_name"]).select(
        "data_id", window_start.alias("window_start"),
        F.explode("entity.vehicle.vehicle.id").alias("vehicle_id"),
    ).where(F.col("vehicle_id").isNotNull()).distinct()
    _write(seen, os.path.join(state, "seen"), batch_id)
    _write(classified.where("late").select("data_id", "file_name", "modified_at", "event_time"),
           os.path.join(state, "late"), batch_id)
    newest = events.agg(F.max("event_time").alias("m")).select(
        F.greatest(F.col("m"), F.lit(prior).cast("timestamp")).alias("max_event"))
    _write(newest, os.path.join(state, "marks"), batch_id)


def start_active_vehicles(
    spark: SparkSession, storage_root: str, state: str, checkpoint: str,
    trigger: dict | None = None, window_seconds: int = 300, delay_seconds: int = 3600,
    feeds: Sequence[str] = (),
) -> StreamingQuery:
    """Stream landed vehicle snapshot files (of ``feeds``, or of all directories) into the windowed distinct-vehicle tables."""
    register(spark)
    files = spark.readStream.format("landing_files").option("depth", "2").option("directories", ",".join(feeds)).load(storage_root)
    parsed = _parsed_with_landing(files)

    def write(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, state, window_seconds, delay_seconds)

    return (parsed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _parsed_with_landing(files: DataFrame) -> DataFrame:
    """Landed files parsed with the vehicle layout, keeping the landing time."""
    parsed = files.select(
        F.col("directory").alias("data_id"), "file_name", "modified_at",
        F.from_json("text", snapshot_schema("vehicle")).alias("__s"))
    return parsed.select("data_id", "file_name", "modified_at", "__s.header", "__s.entity")


def active_vehicles(spark: SparkSession, state: str) -> DataFrame:
    """Final windows: one row per ``(data_id, window_start)`` with distinct kept vehicles."""
    committed = _marks(spark, state)
    seen = spark.read.schema(
        f"data_id STRING, window_start TIMESTAMP, vehicle_id STRING, {BATCH} BIGINT"
    ).parquet(os.path.join(state, "seen"))
    if committed is not None:
        seen = seen.join(committed.select(BATCH), BATCH, "left_semi")
    return seen.groupBy("data_id", "window_start").agg(F.count_distinct("vehicle_id").alias("vehicles"))


def late_files(spark: SparkSession, state: str) -> DataFrame:
    """Side output: files dropped for arriving behind the watermark."""
    return spark.read.schema(
        f"data_id STRING, file_name STRING, modified_at TIMESTAMP, event_time TIMESTAMP, {BATCH} BIGINT"
    ).parquet(os.path.join(state, "late")).drop(BATCH)
