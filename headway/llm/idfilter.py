"""A filter of fixed size that spares wide rows a shuffle before they are joined by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of the filter: a broadcast of at most this many rows, whatever the number of keys.
FILTER_WORDS = 1 << 18


def mark_maybe_in(rows: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with a column ``flag``: false only where ``key`` is surely not in ``keys``.

    Every key sets one bit of a hashed bit set of 2 MB, which goes to all
    tasks.  With a million keys about 6% of the other rows are marked; with
    very many keys all are.  Rows with a null key are marked if ``keys`` has one.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))
    word, bit = F.floor(place / 64), F.pmod(place, F.lit(64)).cast("int")
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    )
    return (
        rows.select(F.struct("*").alias("_row"), word.alias("_word"), bit.alias("_bit"))
        .join(F.broadcast(bits), "_word", "left")
        .select("_row.*", (F.getbit(F.coalesce("_bits", F.lit(0).cast("long")), F.col("_bit")) == 1).alias(flag))
    )


def rows_maybe_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``; none that is in ``keys`` is lost.

    Every key sets one bit of a hashed bit set of 2 MB, which goes to all
    tasks.  An exact join has to follow.  With a million keys about 6% of the
    other rows stay; with very many keys all do, and the join moves them.
    Rows with a null key stay if ``keys`` has one.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_WORDS * 64))
    word, bit = F.floor(place / 64), F.pmod(place, F.lit(64)).cast("int")
    bits = keys.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits")
    )
    return (
        rows.select(F.struct("*").alias("_row"), word.alias("_word"), bit.alias("_bit"))
        .join(F.broadcast(bits), "_word")
        .where(F.getbit("_bits", F.col("_bit")) == 1)
        .select("_row.*")
    )
