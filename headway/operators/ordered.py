"""Neighbour lookups over an ordered sequence that may be very large.

``lag``/``lead`` over ``Window.partitionBy(feed)`` would put every row of a feed
into one task, and a single publisher can hold a large share of all rows.  The
helpers here split each sequence into buckets of consecutive order values,
shift within each bucket, and patch the first (or last) row of a bucket from a
small per-bucket summary.  Work is spread over ``feeds x buckets`` tasks; only
the summary (one row per bucket) is ordered per feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def _shift(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str | Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    direction: int,
    prefix: str,
) -> DataFrame:
    parts = list(partition_cols)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    within = Window.partitionBy(*parts, _BUCKET).orderBy(*order)
    shift = F.lag if direction < 0 else F.lead
    other = F.lead if direction < 0 else F.lag
    staged = df.withColumn(_BUCKET, bucket)
    shifted = staged.select(
        "*",
        shift(F.lit(True)).over(within).isNull().alias("__edge"),
        other(F.lit(True)).over(within).isNull().alias("__far_edge"),
        *[shift(c).over(within).alias(f"__in_{c}") for c in value_cols],
    )
    # One row per bucket: its last (or first) row, handed to the neighbouring
    # bucket.  Taken from the windowed rows themselves, so both branches read
    # the same shuffle output and the input is computed once.
    summary = shifted.where("__far_edge").select(
        *parts, _BUCKET, F.struct(*value_cols).alias("__edge_values"))
    across = Window.partitionBy(*parts).orderBy(_BUCKET)
    summary = summary.select(
        *[F.col(c).alias(f"__s_{c}") for c in parts],
        F.col(_BUCKET).alias("__s_bucket"),
        shift("__edge_values").over(across).alias("__neighbour"))
    cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in parts] + [
        F.col(_BUCKET) == F.col("__s_bucket")]
    joined = shifted.join(summary, cond, "left")
    out_cols = [F.col(c) for c in df.columns]
    shifted_vals = [
        F.when(F.col("__edge"), F.col("__neighbour")[c]).otherwise(F.col(f"__in_{c}")).alias(prefix + c)
        for c in value_cols
    ]
    return joined.select(*out_cols, *shifted_vals)


def previous_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str | Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the preceding row within each partition.

    ``order_col`` is a column name or a list of them.  ``bucket`` must be
    non-decreasing in that order (for example ``floor(order_col / width)``).
    Rows that tie on the order must be equal in ``value_cols``.
    """
    return _shift(df, partition_cols, order_col, value_cols, bucket, -1, prefix)


def next_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str | Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the following row within each partition."""
    return _shift(df, partition_cols, order_col, value_cols, bucket, 1, prefix)


def rank_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    bucket: Column,
    name: str = "rank",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order_col`` order within its partition.

    Rows are numbered within buckets, then offset by the row count of all
    earlier buckets of the partition (a prefix sum over the small per-bucket
    count table).  Ties are numbered in arbitrary order.
    """
    parts = list(partition_cols)
    staged = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*parts, _BUCKET).orderBy(order_col)
    numbered = staged.withColumn("__n", F.row_number().over(within))
    counts = staged.groupBy(*parts, _BUCKET).agg(F.count(F.lit(1)).alias("__c"))
    earlier = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"__s_{c}") for c in parts],
        F.col(_BUCKET).alias("__s_bucket"),
        F.coalesce(F.sum("__c").over(earlier), F.lit(0)).alias("__offset"))
    cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in parts] + [
        F.col(_BUCKET) == F.col("__s_bucket")]
    joined = numbered.join(offsets, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns], (F.col("__offset") + F.col("__n")).cast("bigint").alias(name))


def max_before(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the largest ``value_col`` among strictly earlier rows of the partition.

    Running maximum within buckets, patched with the maximum over all earlier
    buckets from the small per-bucket table.  Null for the first row.
    """
    parts = list(partition_cols)
    staged = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    staged = staged.withColumn("__in_max", F.max(value_col).over(within))
    per_bucket = staged.groupBy(*parts, _BUCKET).agg(F.max(value_col).alias("__bmax"))
    earlier = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        *[F.col(c).alias(f"__s_{c}") for c in parts],
        F.col(_BUCKET).alias("__s_bucket"),
        F.max("__bmax").over(earlier).alias("__earlier_max"))
    cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in parts] + [
        F.col(_BUCKET) == F.col("__s_bucket")]
    joined = staged.join(per_bucket, cond, "inner")
    return joined.select(
        *[F.col(c) for c in df.columns], F.greatest("__in_max", "__earlier_max").alias(name))


def running_sum_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over the row and all earlier rows of its partition.

    Running sum within buckets plus the total of all earlier buckets (a prefix
    sum over the small per-bucket table).  With a 0/1 column this numbers runs
    (gaps and islands) without ordering a whole partition in one task.
    """
    parts = list(partition_cols)
    staged = df.withColumn(_BUCKET, bucket)
    within = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, 0)
    staged = staged.withColumn("__in_sum", F.sum(value_col).over(within))
    totals = staged.groupBy(*parts, _BUCKET).agg(F.sum(value_col).alias("__total"))
    earlier = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__s_{c}") for c in parts],
        F.col(_BUCKET).alias("__s_bucket"),
        F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__offset"))
    cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in parts] + [
        F.col(_BUCKET) == F.col("__s_bucket")]
    joined = staged.join(offsets, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], (F.col("__offset") + F.col("__in_sum")).alias(name))


def neighbours_in_order(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str | Sequence[str],
    value_cols: Sequence[str],
    bucket: Column,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each value column in one pass.

    Same result as :func:`previous_in_order` followed by :func:`next_in_order`,
    with one window over the buckets and one small per-bucket table carrying
    each bucket's first and last values to its neighbours.
    """
    parts = list(partition_cols)
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    within = Window.partitionBy(*parts, _BUCKET).orderBy(*order)
    staged = df.withColumn(_BUCKET, bucket).select(
        "*",
        F.lag(F.lit(True)).over(within).isNull().alias("__first"),
        F.lead(F.lit(True)).over(within).isNull().alias("__last"),
        *[F.lag(c).over(within).alias(f"__lag_{c}") for c in value_cols],
        *[F.lead(c).over(within).alias(f"__lead_{c}") for c in value_cols],
    )
    values = F.struct(*value_cols)
    edges = staged.where(F.col("__first") | F.col("__last")).groupBy(*parts, _BUCKET).agg(
        F.max_by(F.when(F.col("__first"), values), F.col("__first").cast("int")).alias("__head"),
        F.max_by(F.when(F.col("__last"), values), F.col("__last").cast("int")).alias("__tail"),
    )
    across = Window.partitionBy(*parts).orderBy(_BUCKET)
    edges = edges.select(
        *[F.col(c).alias(f"__s_{c}") for c in parts],
        F.col(_BUCKET).alias("__s_bucket"),
        F.lag("__tail").over(across).alias("__before"),
        F.lead("__head").over(across).alias("__after"),
    )
    cond = [F.col(c).eqNullSafe(F.col(f"__s_{c}")) for c in parts] + [
        F.col(_BUCKET) == F.col("__s_bucket")]
    joined = staged.join(edges, cond, "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(F.col("__first"), F.col("__before")[c]).otherwise(F.col(f"__lag_{c}")).alias(f"prev_{c}")
          for c in value_cols],
        *[F.when(F.col("__last"), F.col("__after")[c]).otherwise(F.col(f"__lead_{c}")).alias(f"next_{c}")
          for c in value_cols],
    )
