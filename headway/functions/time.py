"""Epoch-second strings to instants and to local wall-clock time.

Feeds carry epochs as strings.  A string that is not a 64-bit integer gives
null, never an error, so one bad value cannot fail a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "America/Edmonton"

# Largest epoch second that Spark timestamps can hold (year 294247); beyond it
# ``timestamp_seconds`` would overflow.
_MAX_EPOCH_SECONDS = 9_223_372_036_854


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(c: Column | str) -> Column:
    """The string as a 64-bit integer of seconds; null when it is not an integer."""
    return _col(c).try_cast("bigint")


def _in_range(seconds: Column) -> Column:
    return seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def epoch_to_instant(c: Column | str) -> Column:
    """Epoch seconds (string or integer) as an unshifted instant (``TIMESTAMP``)."""
    s = epoch_seconds(c)
    return F.when(_in_range(s), F.timestamp_seconds(s))


def epoch_to_micros(c: Column | str) -> Column:
    """Epoch seconds (string or integer) as microseconds since 1970-01-01 UTC."""
    s = epoch_seconds(c)
    return F.when(_in_range(s), s * F.lit(1_000_000))


def epoch_to_local(c: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds as the wall-clock time in ``zone`` (``TIMESTAMP_NTZ``).

    The result does not depend on the session time zone.  Local time is not
    monotonic across the autumn clock change, so never order or version by it.
    """
    s = epoch_seconds(c)
    utc_wall = F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.when(_in_range(s), F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def instant_to_seconds(c: Column | str) -> Column:
    """An instant (``TIMESTAMP``) back to integer epoch seconds."""
    return F.unix_seconds(_col(c))
