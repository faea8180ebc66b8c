"""Reading the landed tables and resolving the shared storage folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_TABLES = {"vehicle": "vehicle_snapshots", "alert": "alert_snapshots", "trip": "trip_snapshots"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_snapshots(spark: SparkSession, tables_dir: str, kind: str = "vehicle") -> DataFrame:
    """Listed-and-parsed snapshot files of one feed kind (``vehicle``, ``alert`` or ``trip``)."""
    return read_table(spark, tables_dir, SNAPSHOT_TABLES[kind])


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder jobs keep their tables under.

    ``spark.checkpoint.dir`` when the session names one, else the session's
    table warehouse (``spark.sql.warehouse.dir``), which every executor can
    also reach.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "headway", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so several branches can read it without recomputing.

    The rows are written as a Parquet table in a fresh folder under
    :func:`shared_dir` and read back: later scans prune columns and nested
    fields, and adaptive execution sees real sizes.
    """
    from headway.sources.ingest_table import unshredded_variants

    spark = df.sparkSession
    path = run_dir(spark, job)
    with unshredded_variants(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)
