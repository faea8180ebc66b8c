"""Snapshot files as versions of a feed.

A snapshot row is one listed file: ``path``, ``file_name``, ``modified_at`` and
the parsed ``header``/``entity``.  Its version is the integer before the first
dot of the file name; its feed is the directory holding it.  Rows that are
equal in ``path`` are copies of one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.paths import directory_name_of, file_version
from headway.operators.copies import drop_copies
from headway.operators.ordered import neighbours_in_order

DAY_SECONDS = 86_400


def with_file_info(snapshots: DataFrame) -> DataFrame:
    """Add ``data_id`` (directory of the path) and ``version`` (null when the name has none)."""
    return snapshots.withColumns({
        "data_id": directory_name_of("path"),
        "version": file_version("file_name"),
    })


def distinct_files(snapshots: DataFrame) -> DataFrame:
    """One row per path: listed copies of a file are dropped (the wide rows are not shuffled)."""
    return drop_copies(snapshots, ["path"])


def is_valid_version() -> Column:
    """A file is a version when its name has an integer, its header a timestamp and its entity array exists.

    Corrupt files parse to a null header and are rejected rather than read as an
    empty snapshot (which would close every open history row).  The entity
    test reads only the entity ids, so a scan that needs nothing else from the
    entities prunes them away.
    """
    return (
        F.col("version").isNotNull()
        & F.col("header.timestamp").isNotNull()
        & F.col("entity.id").isNotNull()
    )


def valid_snapshots(snapshots: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid versions with ``data_id`` and ``version`` columns; copies dropped when ``distinct``."""
    df = with_file_info(snapshots).where(is_valid_version())
    return distinct_files(df) if distinct else df


def version_table(valid: DataFrame, bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row per ``(data_id, version)`` with the feed's previous and next version.

    Built from whole snapshots before any explode, so an empty snapshot is still
    a version.  Ordering per feed is split into day buckets (see
    :mod:`headway.operators.ordered`), so a feed with many versions is not
    ordered in a single task.
    """
    versions = valid.select("data_id", "version").distinct()
    bucket = F.floor(F.col("version") / bucket_seconds)
    return neighbours_in_order(versions, ["data_id"], "version", ["version"], bucket)


def snapshot_verdicts(snapshots: DataFrame) -> DataFrame:
    """Classify each distinct path: ``bad_name``, ``corrupt``, ``no_timestamp``, ``empty`` or ``valid``.

    ``late`` marks a file that landed after a file of the same directory with a
    higher version, i.e. out of version order.
    """
    files = distinct_files(with_file_info(snapshots))
    verdict = (
        F.when(F.col("version").isNull(), "bad_name")
        .when(F.col("header").isNull(), "corrupt")
        .when(F.col("header.timestamp").try_cast("bigint").isNull(), "no_timestamp")
        .when(F.coalesce(F.size("entity.id"), F.lit(0)) <= 0, "empty")
        .otherwise("valid")
    )
    files = files.select("path", "data_id", "version", "modified_at", verdict.alias("verdict"))
    # A file is late when some higher version of its directory landed earlier:
    # the minimum landing time over all higher versions is before its own.
    # Computed per directory over (version, landing time) pairs only.
    landed = files.where(F.col("version").isNotNull()).groupBy("data_id", "version").agg(
        F.min("modified_at").alias("first_landed"))
    bucket = F.floor(F.col("version") / DAY_SECONDS)
    suffix_min = _suffix_min(landed, bucket)
    out = files.join(suffix_min, ["data_id", "version"], "left")
    late = F.coalesce(F.col("later_min_landed") < F.col("modified_at"), F.lit(False))
    return out.select("path", "version", "verdict", late.alias("late"))


def _suffix_min(landed: DataFrame, bucket: Column) -> DataFrame:
    """For each ``(data_id, version)``: earliest landing among strictly higher versions of the feed.

    Suffix minimum within each bucket, patched with the minimum over all later
    buckets from a one-row-per-bucket summary.
    """
    from pyspark.sql import Window

    staged = landed.withColumn("__b", bucket)
    within = Window.partitionBy("data_id", "__b").orderBy(F.col("version").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn("__in_min", F.min("first_landed").over(within))
    per_bucket = staged.groupBy("data_id", "__b").agg(F.min("first_landed").alias("__bmin"))
    later = Window.partitionBy("data_id").orderBy(F.col("__b").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("__later_min", F.min("__bmin").over(later))
    out = staged.join(per_bucket.select("data_id", "__b", "__later_min"), ["data_id", "__b"], "left")
    return out.select(
        "data_id", "version",
        F.least("__in_min", "__later_min").alias("later_min_landed"))
