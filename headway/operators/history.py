"""Type-2 history (slowly changing dimension) from ordered full snapshots.

Every version of a feed is a complete state.  Per key, in version order:

* a key that appears, or reappears after a version without it, opens a row;
* a change in a tracked column (compared null-safely) closes the open row at
  that version and opens another;
* a change only in untracked columns keeps the interval and takes the latest
  values;
* a key missing from a version is closed there; an empty version closes all;
* null key parts are equal to each other.

Intervals are half-open ``[__START_AT, __END_AT)`` with bounds at version
instants; ``__END_AT`` is null while the row is current.

Plan: the version table (one row per snapshot) is joined by ``(feed,
version)`` — adaptive execution broadcasts it when its measured size is
small; duplicates of a key within a version are removed by an aggregate with
map-side partial aggregation (so a key that is null in many rows cannot pile
up in one task); run detection and interval assembly then share one
partitioning by key, holding at most one row per key and version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.time import epoch_to_instant

START = "__START_AT"
END = "__END_AT"


def _differs(columns: Sequence[str]) -> Column:
    changed = F.lit(False)
    for c in columns:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))
    return changed


def type2_history(
    rows: DataFrame,
    versions: DataFrame,
    *,
    feed_cols: Sequence[str] = ("data_id",),
    key_cols: Sequence[str],
    attr_cols: Sequence[str],
    except_cols: Sequence[str] = (),
    prefer: Column | None = None,
    version_col: str = "version",
    carry_start: str | None = None,
) -> DataFrame:
    """History rows: ``feed_cols + key_cols + attr_cols + [__START_AT, __END_AT]``.

    ``rows`` holds the flat rows of valid versions (``version_col`` is epoch
    seconds).  ``versions`` holds one row per ``(feed, version)`` with
    ``next_version``, including versions without rows, as built by
    :func:`headway.operators.snapshots.version_table`.  Columns of
    ``attr_cols`` not in ``except_cols`` are tracked.

    When a key occurs more than once in a version, the row with the greatest
    ``prefer`` value is kept (a struct compares field by field, nulls lowest);
    without ``prefer`` such a duplicate raises an error.

    ``carry_start`` names a ``TIMESTAMP`` column that, when set on the first
    row of a run, replaces that run's ``__START_AT``: rows of an existing
    history fed back in as a snapshot keep their original start.
    """
    feed, keys, attrs = list(feed_cols), list(key_cols), list(attr_cols)
    tracked = [c for c in attrs if c not in set(except_cols)]
    part = feed + keys
    carried = [carry_start] if carry_start else []
    payload = attrs + carried

    with_next = rows.select(*part, version_col, *payload, *([prefer.alias("__prefer")] if prefer is not None else [])).join(
        versions.select(*feed, F.col("version").alias(version_col), "next_version"),
        feed + [version_col], "inner")
    # One row per (key, version).  An aggregate, so copies and repeated keys
    # collapse map-side before any shuffle: a key that is null in many rows
    # of a large feed never reaches one task with more than one row per version.
    if prefer is not None:
        picked = F.max_by(F.struct(*payload, "next_version"), F.col("__prefer"))
        per_version = with_next.groupBy(*part, version_col).agg(picked.alias("__row"))
    else:
        per_version = with_next.groupBy(*part, version_col).agg(
            F.first(F.struct(*payload, "next_version")).alias("__row"),
            F.count(F.lit(1)).alias("__n"),
        ).withColumn("__row", F.when(
            F.col("__n") > 1,
            F.raise_error(F.lit("a key occurs twice in one version; pass a prefer order")),
        ).otherwise(F.col("__row")))
    flat = per_version.select(
        *part, version_col, *[F.col("__row")[c].alias(c) for c in payload + ["next_version"]])

    # Runs of consecutive versions with equal tracked values; one partitioning
    # by key serves run detection and interval assembly.
    w = Window.partitionBy(*part).orderBy(version_col)
    prev = [F.lag(c).over(w).alias(f"__prev_{c}") for c in tracked]
    staged = flat.select("*", F.lag("next_version").over(w).alias("__prev_next"), *prev)
    opens = (
        F.col("__prev_next").isNull()
        | (F.col("__prev_next") != F.col(version_col))
        | _differs(tracked)
    )
    runs = staged.withColumn(
        "__run", F.sum(opens.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    intervals = runs.groupBy(*part, "__run").agg(
        F.min(version_col).alias("__start"),
        F.max_by(F.struct(*attrs, "next_version"), F.col(version_col)).alias("__last"),
        *([F.min_by(carry_start, F.col(version_col)).alias("__carried")] if carry_start else []),
    )
    start = epoch_to_instant(F.col("__start"))
    if carry_start:
        start = F.coalesce(F.col("__carried"), start)
    return intervals.select(
        *part,
        *[F.col("__last")[c].alias(c) for c in attrs],
        start.alias(START),
        epoch_to_instant(F.col("__last.next_version")).alias(END),
    )


def as_of(history: DataFrame, instant: Column | str) -> DataFrame:
    """Rows of a history valid at ``instant``: ``__START_AT <= t < __END_AT`` (open end = current)."""
    t = F.lit(instant).cast("timestamp") if isinstance(instant, str) else instant
    return history.where((F.col(START) <= t) & (F.col(END).isNull() | (t < F.col(END))))


def change_log(history: DataFrame, key_cols: Sequence[str], version_name: str = "version") -> DataFrame:
    """Inserts, updates and deletes implied by a history, one row per key and version.

    A row whose start meets the end of the key's previous row is an update,
    otherwise an insert (first or reappearing).  A row whose end is not the
    start of the key's next row is a delete at that end.
    """
    w = Window.partitionBy(*key_cols).orderBy(START)
    staged = history.select(
        *key_cols, START, END,
        F.lag(END).over(w).alias("__prev_end"),
        F.lead(START).over(w).alias("__next_start"),
    )
    starts = staged.select(
        *key_cols,
        F.unix_seconds(START).alias(version_name),
        F.when(F.col("__prev_end").eqNullSafe(F.col(START)), "update").otherwise("insert").alias("change"),
    )
    ends = staged.where(
        F.col(END).isNotNull() & ~F.col("__next_start").eqNullSafe(F.col(END))
    ).select(*key_cols, F.unix_seconds(END).alias(version_name), F.lit("delete").alias("change"))
    return starts.unionByName(ends)


def integrity_violations(history: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per violation, with its key and kind: ``overlap``, ``multiple_open`` or ``empty_interval``."""
    w = Window.partitionBy(*key_cols).orderBy(START, END)
    staged = history.select(
        *key_cols, START, END,
        F.lag(END).over(w).alias("__prev_end"),
        F.lag(START).over(w).alias("__prev_start"),
    )
    overlap = F.col("__prev_start").isNotNull() & (
        F.col("__prev_end").isNull() | (F.col("__prev_end") > F.col(START)))
    empty = F.col(END).isNotNull() & (F.col(END) <= F.col(START))
    flagged = staged.select(
        *key_cols,
        F.filter(
            F.array(
                F.when(overlap, F.lit("overlap")),
                F.when(empty, F.lit("empty_interval")),
            ),
            lambda k: k.isNotNull(),
        ).alias("__kinds"),
    ).select(*key_cols, F.explode("__kinds").alias("kind"))
    open_twice = history.where(F.col(END).isNull()).groupBy(*key_cols).count().where(
        "count > 1").select(*key_cols, F.lit("multiple_open").alias("kind"))
    return flagged.unionByName(open_twice)
