"""Snapshot files in landing directories: listing, and the append-only bronze table.

The landing area is a folder (the storage root) holding ``landing/<data_id>/<file>``;
paths are reported relative to it, as ``/landing/<data_id>/<file>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from headway.functions.paths import strip_scheme
from headway.schemas import FEED_KINDS, snapshot_schema
from headway.sources.landing import register


def list_snapshots(spark: SparkSession, storage_root: str, catalog: DataFrame | None = None) -> DataFrame:
    """Every file in every feed directory: ``path, file_name, data_id, feed``.

    Hidden-looking names (``_notes.txt``) count like any other file.  ``feed``
    is the feed kind (``vehicle``, ``alert``, ``trip``) from the catalog's feed name.
    """
    register(spark)
    files = (spark.read.format("landing_files").option("text", "false").option("depth", "2")
             .load(storage_root))
    listed = files.select(
        strip_scheme("path").alias("path"), "file_name", F.col("directory").alias("data_id"))
    if catalog is None:
        return listed.withColumn("feed", F.lit(None).cast("string"))
    kinds = F.create_map(*[F.lit(x) for kv in FEED_KINDS.items() for x in kv])
    feeds = catalog.select("data_id", kinds[F.col("feed_name")].alias("feed"))
    return listed.join(feeds, "data_id", "left").select("path", "file_name", "data_id", "feed")


def read_landing_files(spark: SparkSession, storage_root: str) -> DataFrame:
    """Every landed file with its text (see :mod:`headway.sources.landing` for the columns)."""
    register(spark)
    return spark.read.format("landing_files").option("depth", "2").load(storage_root)


def write_landing_files(files: DataFrame, storage_root: str) -> None:
    """Write each row of ``files`` (path, text) as a file below the root; no reader sees half of one."""
    register(files.sparkSession)
    files.select("path", "text").write.format("landing_files").mode("append").save(storage_root)


def parse_snapshot_files(files: DataFrame, kind: str = "vehicle") -> DataFrame:
    """Landed file rows to bronze rows: the whole file parsed with the fixed feed layout.

    Unparseable files keep their row with null ``header`` and ``entity``.
    """
    parsed = files.select(
        F.col("directory").alias("data_id"), "file_name",
        F.from_json("text", snapshot_schema(kind)).alias("__s"))
    return parsed.select("data_id", "file_name", "__s.header", "__s.entity")


def start_bronze_stream(
    spark: SparkSession,
    storage_root: str,
    bronze_path: str,
    checkpoint: str,
    kind: str = "vehicle",
    trigger: dict | None = None,
    feeds: Sequence[str] = (),
) -> StreamingQuery:
    """Stream new snapshot files into the append-only bronze table (Parquet).

    ``feeds`` names the feeds (their directories) to read: all if none are
    named, which suits an area that holds files of one ``kind`` only.
    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``: process everything present, then stop).  The checkpoint
    records what was read, so a restart re-reads nothing.
    """
    register(spark)
    files = spark.readStream.format("landing_files").option("depth", "2").option("directories", ",".join(feeds)).load(storage_root)
    writer = (parse_snapshot_files(files, kind).writeStream.format("parquet")
              .option("path", bronze_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_bronze(spark: SparkSession, bronze_path: str, kind: str = "vehicle") -> DataFrame:
    """The bronze table as committed by the stream."""
    from headway.schemas import bronze_schema

    return spark.read.schema(bronze_schema(kind)).parquet(bronze_path)
