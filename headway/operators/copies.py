"""Removing landed copies (rows repeated under one key) without shuffling the wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headway.sources.tables import materialize


def drop_copies(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows equal in ``key_cols`` are identical copies.

    Copies are rare, so a narrow pass counts rows per key and writes the
    repeated keys down.  Their true size is thus known when the joins are
    planned: while it is small they are broadcast, rows of keys seen once pass
    through without a shuffle, and only rows of repeated keys are deduplicated.
    """
    keys = list(key_cols)
    repeated = df.groupBy(*keys).count().where("count > 1").select(*keys)
    if not df.isStreaming:
        repeated = materialize(repeated, "repeated_keys")
    once = df.join(repeated, keys, "left_anti")
    twice = df.join(repeated, keys, "left_semi").dropDuplicates(keys)
    return once.unionByName(twice)
