"""Column functions: epoch conversion, path parsing, and the GTFS-Realtime layout."""

from headway.functions.paths import directory_name_of, file_name_of, file_version, strip_scheme
from headway.functions.time import (
    DEFAULT_ZONE,
    epoch_seconds,
    epoch_to_instant,
    epoch_to_local,
    epoch_to_micros,
    instant_to_seconds,
)

__all__ = [
    "DEFAULT_ZONE",
    "directory_name_of",
    "epoch_seconds",
    "epoch_to_instant",
    "file_name_of",
    "instant_to_seconds",
]
