"""Vehicle history kept up to date as snapshot files land.

Files arrive in landing order (``modified_at``, then version).  Per feed a
cursor holds the highest applied version; a valid file is applied only when
its version is above every version accepted before it, otherwise it is
ignored for good.  Each run applies all newly accepted versions at once: the
open history rows are fed back in as a snapshot at the cursor version
(keeping their original ``__START_AT``), followed by the new snapshots, and
the type-2 rules run over that sequence.

State lives in two tables partitioned by run number: ``rows`` (the rows a
run closed, and the complete set of rows open after it, told apart by an
``is_open`` partition) and the per-feed ``cursor``.  A run writes its rows,
then its cursor; a run counts as committed once its cursor partition exists.
The history as of run n is every closed row of runs up to n plus the open
rows of run n.  A retried run rewrites its own partitions (dynamic partition
overwrite), so a crash at any point leaves the last committed run intact and
the retry is idempotent.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_ZONE
from headway.operators import history as hist
from headway.operators.flatten import FLAT_POSITION_COLUMNS, vehicle_observations
from headway.operators.ordered import max_before
from headway.operators.snapshots import DAY_SECONDS, valid_snapshots, version_table
from headway.schemas import VEHICLE_HISTORY_DDL, snapshot_schema
from headway.sources.tables import materialize

RUN = "run"
KEYS = ["trip_id", "vehicle_id"]
ATTRS = ["entity_id", "snapshot_ts", "position_update_ts", "vehicle_latitude", "vehicle_longitude"]


def _prefer():
    return F.struct("position_update_ts", "entity_id", "vehicle_latitude", "vehicle_longitude")


def accepted_files(landed: DataFrame) -> DataFrame:
    """Valid files accepted in landing order: version above all earlier accepted versions of the feed.

    A file's version exceeds every earlier accepted version exactly when it
    exceeds every earlier valid version, so the test is a running maximum.
    """
    valid = valid_snapshots(landed).select("data_id", "path", "version", "modified_at")
    bucket = F.floor(F.unix_seconds("modified_at") / DAY_SECONDS)
    ranked = max_before(valid, ["data_id"], ["modified_at", "version"], "version", bucket, "__earlier")
    return ranked.where(F.col("__earlier").isNull() | (F.col("version") > F.col("__earlier"))).drop("__earlier")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


OPEN = "is_open"


def _paths(state: str):
    return os.path.join(state, "rows"), os.path.join(state, "cursor")


def committed_run(spark: SparkSession, state: str) -> int | None:
    """Number of the last committed run, or None before the first."""
    cursor = _read(spark, os.path.join(state, "cursor"), f"data_id STRING, cursor BIGINT, {RUN} INT")
    if cursor is None:
        return None
    return cursor.agg(F.max(RUN)).collect()[0][0]


def _rows(spark: SparkSession, state: str) -> DataFrame | None:
    return _read(spark, os.path.join(state, "rows"), f"{VEHICLE_HISTORY_DDL}, {RUN} INT, {OPEN} BOOLEAN")


def _as_of_run(rows: DataFrame, run: int) -> DataFrame:
    """Closed rows of every run up to ``run`` and the open rows written by ``run``."""
    return rows.where(
        (~F.col(OPEN) & (F.col(RUN) <= run)) | (F.col(OPEN) & (F.col(RUN) == run))
    )


def read_history(spark: SparkSession, state: str) -> DataFrame:
    """The history as of the last committed run."""
    run = committed_run(spark, state)
    rows = _rows(spark, state)
    if run is None or rows is None:
        return spark.createDataFrame([], VEHICLE_HISTORY_DDL)
    return _as_of_run(rows, run).drop(RUN, OPEN)


def apply_landed(spark: SparkSession, landed: DataFrame, state: str, zone: str = DEFAULT_ZONE) -> int | None:
    """Apply every newly accepted version among ``landed`` snapshot rows; returns the committed run.

    Each run writes its closed and open rows in one go (partitioned by run
    and open flag), then the cursor; the cursor partition commits the run.
    """
    rows_p, cursor_p = _paths(state)
    run = committed_run(spark, state)
    cursor = None
    seeds = None
    if run is not None:
        cursor = _read(spark, cursor_p, f"data_id STRING, cursor BIGINT, {RUN} INT").where(
            F.col(RUN) == run).drop(RUN)
        stored = _rows(spark, state)
        if stored is not None:
            seeds = stored.where(F.col(OPEN) & (F.col(RUN) == run)).drop(RUN, OPEN)

    accepted = accepted_files(landed)
    if cursor is not None:
        accepted = accepted.join(cursor, "data_id", "left").where(
            F.col("cursor").isNull() | (F.col("version") > F.col("cursor"))).drop("cursor")
    accepted = materialize(accepted.select("data_id", "path", "version"), "accepted_versions")
    if accepted.isEmpty():
        return run

    snaps = valid_snapshots(landed).join(accepted.select("path"), "path", "left_semi")
    rows = vehicle_observations(snaps, zone).select(
        "data_id", "version", *KEYS, *ATTRS, F.lit(None).cast("timestamp").alias("__orig_start"))
    version_rows = accepted.select("data_id", "version")
    if cursor is not None:
        version_rows = version_rows.unionByName(cursor.select("data_id", F.col("cursor").alias("version")))
        if seeds is not None:
            seed_rows = seeds.join(cursor, "data_id").select(
                "data_id", F.col("cursor").alias("version"), *KEYS, *ATTRS,
                F.col(hist.START).alias("__orig_start"))
            rows = rows.unionByName(seed_rows)
    versions = version_table(version_rows)
    history = hist.type2_history(
        rows, versions, key_cols=KEYS, attr_cols=ATTRS, prefer=_prefer(), carry_start="__orig_start",
    ).select("data_id", *FLAT_POSITION_COLUMNS, hist.START, hist.END)

    new_cursor = version_rows.groupBy("data_id").agg(F.max("version").alias("cursor"))
    nxt = 0 if run is None else run + 1
    _write_run(history.withColumn(OPEN, F.col(hist.END).isNull()), rows_p, nxt, [OPEN])
    _write_run(new_cursor, cursor_p, nxt)
    return nxt


def _write_run(df: DataFrame, path: str, run: int, extra_partitions=()) -> None:
    (df.withColumn(RUN, F.lit(run)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy(RUN, *extra_partitions).parquet(path))


def start_incremental_history(
    spark: SparkSession, storage_root: str, state: str, checkpoint: str,
    trigger: dict | None = None, zone: str = DEFAULT_ZONE, feeds: Sequence[str] = (),
):
    """Keep the vehicle history up to date from snapshot files as they land (a file stream).

    ``feeds`` names the vehicle feeds to read; without it every directory
    must hold vehicle files.

    Each micro-batch holds the files landed since the previous one; they are
    applied with :func:`apply_landed`, whose stored cursor stands for every
    earlier batch.  A replayed micro-batch finds its versions at or below the
    committed cursor and changes nothing.
    """
    from headway.sources.landing import register

    register(spark)
    files = spark.readStream.format("landing_files").option("depth", "2").option("directories", ",".join(feeds)).load(storage_root)
    snapshots = files.select(
        "path", "file_name", "modified_at",
        F.from_json("text", snapshot_schema("vehicle")).alias("__s"),
    ).select("path", "file_name", "modified_at", "__s.header", "__s.entity")

    def apply(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several steps of the run: read the landed files once.
        apply_landed(batch.sparkSession, materialize(batch, "landed_snapshots"), state, zone)

    return (snapshots.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
