"""The ingest table: append-only records partitioned by feed, with idempotent batch retries.

Each write carries a batch id.  Files are laid out as
``data_id=<feed>/ingest_batch=<id>/`` and written with dynamic partition
overwrite, so retrying a batch replaces exactly the files of that batch and
never duplicates rows, while other batches stay untouched.  A failed write
raises and commits nothing.  Readers filter by ``data_id`` and get partition
pruning.

Continuous ingest leaves many small files.  :meth:`IngestTable.compact` merges
them into batches named ``merged-...``.  Which merged batches count, and which
batches they replaced, is kept in numbered records under ``_merges``; a record
counts from the moment its ``_SUCCESS`` marker exists, so readers see all of a
merge or nothing of it.  One process at a time may compact a table.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.schemas import INGEST_DDL

INGEST_COLUMNS = ["update_ts", "data_id", "blob_id", "payload"]
BATCH_COLUMN = "ingest_batch"
MERGES = "_merges"
REJECT_DAY = "polled_day"


@contextmanager
def unshredded_variants(spark: SparkSession):
    """Write VARIANT columns whole rather than shredded into typed sub-columns.

    Feed messages are large documents with hundreds of entities that are read
    whole; shredding them costs several times the write and read time and
    saves nothing.  The session setting is restored afterwards.
    """
    key = "spark.sql.variant.writeShredding.enabled"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def write_batch(df: DataFrame, path: str, batch_id: str, partition_cols=("data_id",)) -> None:
    """Write one batch under ``<partitions>/ingest_batch=<id>/``, replacing only that batch's files."""
    with unshredded_variants(df.sparkSession):
        (df.withColumn(BATCH_COLUMN, F.lit(str(batch_id)))
           .write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_cols, BATCH_COLUMN)
           .parquet(path))


def append_ingest(records: DataFrame, path: str, batch_id: str) -> None:
    """Append one batch of ``(update_ts, data_id, blob_id, payload)`` rows; a retry replaces the batch."""
    write_batch(records.select(*INGEST_COLUMNS), path, batch_id)


def hadoop_path(spark: SparkSession, *parts: str):
    """A path and its file system, wherever the table is stored."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _last_merge(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """Number and record (``data_id, ingest_batch, counts``) of the last complete merge."""
    pattern, fs = hadoop_path(spark, path, MERGES, "*", "_SUCCESS")
    numbers = [int(found.getPath().getParent().getName()) for found in fs.globStatus(pattern) or []]
    if not numbers:
        return 0, None
    schema = f"data_id STRING, {BATCH_COLUMN} STRING, counts BOOLEAN"
    return max(numbers), spark.read.schema(schema).parquet(f"{path}/{MERGES}/{max(numbers):08d}")


def _current_rows(spark: SparkSession, path: str, *file_columns: Column) -> DataFrame:
    """The rows that count, with their batch: without replaced batches and unfinished merges."""
    rows = spark.read.schema(f"{INGEST_DDL}, {BATCH_COLUMN} STRING").parquet(path).select("*", *file_columns)
    appended = ~F.startswith(BATCH_COLUMN, F.lit("merged-"))
    record = _last_merge(spark, path)[1]
    if record is None:
        return rows.where(appended)
    return rows.join(record, ["data_id", BATCH_COLUMN], "left").where(F.coalesce("counts", appended)).drop("counts")


def read_ingest(spark: SparkSession, path: str) -> DataFrame:
    """The ingest table as written: ``update_ts, data_id, blob_id, payload``."""
    return _current_rows(spark, path).select(*INGEST_COLUMNS)


class IngestTable:
    """An ingest table that one run appends to and compacts.

    Only files that this object wrote are ever deleted.  Others that a merge
    replaced are no longer read, and :meth:`replaced` names them, so that the
    table's owner can remove them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._own_batches: set[str] = set()

    def append(self, records: DataFrame, batch_id: str) -> None:
        """See :func:`append_ingest`; names that start with ``merged-`` are taken."""
        if str(batch_id).startswith("merged-"):
            raise ValueError(f"batch id {batch_id!r}: names that start with merged- are kept for merged files")
        append_ingest(records, self.path, batch_id)
        self._own_batches.add(str(batch_id))

    def read(self) -> DataFrame:
        return read_ingest(self.spark, self.path)

    def files(self) -> DataFrame:
        """The data files that a reader reads: ``data_id, ingest_batch, file, bytes``."""
        file, size = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")
        return _current_rows(self.spark, self.path, file, size).select("data_id", BATCH_COLUMN, "file", "bytes").distinct()

    def replaced(self) -> DataFrame:
        """Batches that a merge replaced and that are still stored: ``data_id, ingest_batch``."""
        record = _last_merge(self.spark, self.path)[1]
        stored = self.spark.read.schema(f"{INGEST_DDL}, {BATCH_COLUMN} STRING").parquet(self.path).select("data_id", BATCH_COLUMN).distinct()
        return stored.where("false") if record is None else stored.join(record.where("not counts"), ["data_id", BATCH_COLUMN], "left_semi")

    def _to_merge(self, target_bytes: int) -> DataFrame:
        """Batches to merge, with the number of files that they become together (``data_id, ingest_batch, parts``).

        A feed that fits one file becomes one file.  Of a larger feed only
        batches of small files are merged, so full files are written once.
        """
        feed = Window.partitionBy("data_id")
        batches = self.files().groupBy("data_id", BATCH_COLUMN).agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("files"))
        small = (F.sum("bytes").over(feed) <= target_bytes) | (F.col("bytes") / F.col("files") < target_bytes / 2)
        fresh = F.max((~F.startswith(BATCH_COLUMN, F.lit("merged-"))).cast("int")).over(feed) == 1
        parts = F.ceil(F.sum("bytes").over(feed) / target_bytes)
        return batches.withColumn("small", small).where("small").select(
            "data_id", BATCH_COLUMN, parts.alias("parts"), F.sum("files").over(feed).alias("files"), fresh.alias("fresh")
        ).where("fresh and files > parts").select("data_id", BATCH_COLUMN, "parts")

    def compact(self, target_bytes: int = 128 << 20) -> None:
        """Merge small files of each feed into files of about ``target_bytes``; no row changes.

        The merged files are written first, then the record that makes them
        count, then replaced files are deleted.  A run that stops in between
        has changed nothing for readers, or all; the next one goes on from there.
        """
        number, record = _last_merge(self.spark, self.path)
        chosen = self._to_merge(target_bytes).persist()
        try:
            if not chosen.isEmpty():
                self._merge(chosen, number + 1)
                self._commit(chosen, record, number + 1)
        finally:
            chosen.unpersist()
        self._delete_replaced()

    def _merge(self, chosen: DataFrame, number: int) -> None:
        # Dealt by place in the old files: the same for a task that runs again, and even if rows repeat.
        place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
        rows = _current_rows(self.spark, self.path, place).join(chosen, ["data_id", BATCH_COLUMN])
        merged = rows.withColumn(BATCH_COLUMN, F.format_string(f"merged-{number:08d}-%d", F.pmod("place", "parts"))).select(*INGEST_COLUMNS, BATCH_COLUMN)
        with unshredded_variants(self.spark):
            (merged.repartition("data_id", BATCH_COLUMN)  # one task, hence one file, for each
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("data_id", BATCH_COLUMN).parquet(self.path))

    def _commit(self, chosen: DataFrame, record: DataFrame | None, number: int) -> None:
        stored = self.spark.read.schema(f"{INGEST_DDL}, {BATCH_COLUMN} STRING").parquet(self.path).select("data_id", BATCH_COLUMN).distinct()
        known = chosen.select("data_id", BATCH_COLUMN, F.lit(False).alias("now"))
        if record is not None:
            known = known.join(record, ["data_id", BATCH_COLUMN], "full").select("data_id", BATCH_COLUMN, F.coalesce("now", "counts").alias("now"))
        new = F.when(F.startswith(BATCH_COLUMN, F.lit(f"merged-{number:08d}-")), F.lit(True))
        state = stored.join(known, ["data_id", BATCH_COLUMN], "left").select("data_id", BATCH_COLUMN, F.coalesce(new, "now").alias("counts"))
        state.where("counts is not null").coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{MERGES}/{number:08d}")
        self._own_batches.update(row[0] for row in state.where(new).select(BATCH_COLUMN).distinct().collect())

    def _delete_replaced(self) -> None:
        for data_id, batch in self.replaced().where(F.col(BATCH_COLUMN).isin(*self._own_batches)).toLocalIterator():
            folder, fs = hadoop_path(self.spark, self.path, f"data_id={data_id}", f"{BATCH_COLUMN}={batch}")
            fs.delete(folder, True)


def reject_day(polled_at: str = "polled_at") -> Column:
    """The UTC day of a poll as a number, by which rejects are filed; -1 if the poll has no time."""
    return F.coalesce(F.floor(F.unix_seconds(polled_at) / 86_400), F.lit(-1)).alias(REJECT_DAY)


def write_rejects(rejects: DataFrame, path: str, batch_id: str) -> None:
    """Rejected polls with the failing stage, kept as a table by day and feed rather than log lines."""
    write_batch(rejects.select("*", reject_day()), path, batch_id, (REJECT_DAY, "data_id"))


def rejected_on(spark: SparkSession, path: str, days: Iterable[int]) -> DataFrame:
    """Ids and batches of the polls rejected on some days; files of other days are not even listed."""
    schema = f"poll_id BIGINT, {BATCH_COLUMN} STRING"
    folders = [hadoop_path(spark, path, f"{REJECT_DAY}={day}") for day in days]
    stored = [str(folder) for folder, fs in folders if fs.exists(folder)]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*stored).select("poll_id", BATCH_COLUMN)
