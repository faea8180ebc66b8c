"""Column helpers for snapshot file paths and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A storage scheme: a letter, then letters, digits, '+', '.' or '-', then ':'.
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_scheme(path: Column | str) -> Column:
    """The path without a leading storage scheme such as ``dbfs:`` or ``file:``."""
    return F.regexp_replace(_col(path), SCHEME_PATTERN, "")


def file_version(file_name: Column | str) -> Column:
    """The integer before the first dot of a file name as a 64-bit version, else null.

    ``007.json`` is version 7, ``2147483648.json`` is read past 32 bits, and
    ``_notes.txt`` has no version.
    """
    return F.substring_index(_col(file_name), ".", 1).try_cast("bigint")


def file_name_of(path: Column | str) -> Column:
    """Last path segment."""
    return F.substring_index(_col(path), "/", -1)


def directory_name_of(path: Column | str) -> Column:
    """Name of the directory holding the file: the feed's ``data_id`` for snapshot paths."""
    return F.element_at(F.split(_col(path), "/"), -2)
