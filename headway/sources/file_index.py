"""A lasting index of landed files, so that no job has to search or open what an earlier one has seen.

The index is a table partitioned by the day of the run that added a file:
``path, file_name, data_id, version, modified_at, size, added_on``.  A run
lists the landing area on executors (names only, one directory per task) and
adds the files that other days' runs have not.  It replaces its own day's rows
as a whole, so a repeated or interrupted run neither misses nor repeats a file.

Files are read through the index by as many tasks as their sizes call for,
however few directories they lie in.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.paths import file_version
from headway.sources.landing import local_path, register

INDEX_DDL = (
    "path STRING, file_name STRING, data_id STRING, version BIGINT, modified_at TIMESTAMP, size BIGINT, added_on DATE"
)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """All indexed files, once each."""
    return spark.read.schema(INDEX_DDL).parquet(index_path)


def extend_index(spark: SparkSession, storage_root: str, index_path: str, day: dt.date) -> None:
    """Add the files that landed since the last run, as those of ``day``; no file is opened."""
    register(spark)
    listed = spark.read.format("landing_files").option("text", "false").option("depth", "2").load(storage_root).select(
        "path", "file_name", F.col("directory").alias("data_id"), file_version("file_name").alias("version"),
        "modified_at", "size", F.lit(day).alias("added_on"))
    spark.createDataFrame([], INDEX_DDL).write.mode("append").partitionBy("added_on").parquet(index_path)  # an empty index to start from
    known = read_index(spark, index_path).where(F.col("added_on") != F.lit(day)).select("path")
    (listed.join(known, "path", "left_anti").hint("rebalance")  # listed by many tasks, written as few files
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("added_on").parquet(index_path))


def read_files(entries: DataFrame, storage_root: str, task_bytes: int = 64 << 20, task_files: int = 2000) -> DataFrame:
    """The files of some index ``entries`` with their ``text``, dealt to tasks by number and size.

    Same columns as the ``landing_files`` source gives.  A file that has gone
    since it was indexed fails the job rather than reading as empty.
    """
    root = local_path(storage_root)
    total, count = entries.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    tasks = max(1, -(-total // task_bytes), -(-count // task_files))

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            # One file at a time, so that a task never holds all its texts.
            for i, path in enumerate(batch.column("path").to_pylist()):
                with open(os.path.join(root, path.lstrip("/")), "rb") as fh:
                    text = fh.read().decode("utf-8", errors="replace")
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, pa.array([text])], names=[*batch.schema.names, "text"])

    named = entries.select("path", "file_name", F.col("data_id").alias("directory"), "modified_at", "size")
    return named.repartition(tasks, "path").mapInArrow(
        read, "path STRING, file_name STRING, directory STRING, modified_at TIMESTAMP, size BIGINT, text STRING")
