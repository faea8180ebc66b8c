"""Fixed layouts of the three GTFS-Realtime feeds and of the tables built from them.

Every nested field is nullable.  Epoch fields inside feeds are strings of
seconds, exactly as the feeds deliver them; conversion happens in
:mod:`headway.functions.time`.  Schemas are never inferred from data.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

HEADER_DDL = "STRUCT<gtfsRealtimeVersion: STRING, incrementality: STRING, timestamp: STRING>"

VEHICLE_ENTITY_DDL = (
    "STRUCT<id: STRING, vehicle: STRUCT<"
    "position: STRUCT<latitude: DOUBLE, longitude: DOUBLE>, "
    "timestamp: STRING, trip: STRUCT<tripId: STRING>, vehicle: STRUCT<id: STRING>>>"
)

_TRANSLATED = "STRUCT<translation: ARRAY<STRUCT<language: STRING, text: STRING>>>"

ALERT_ENTITY_DDL = (
    "STRUCT<id: STRING, alert: STRUCT<"
    "activePeriod: ARRAY<STRUCT<`end`: STRING, start: STRING>>, "
    "informedEntity: ARRAY<STRUCT<agencyId: STRING, routeId: STRING, stopId: STRING>>, "
    f"headerText: {_TRANSLATED}, descriptionText: {_TRANSLATED}>>"
)

TRIP_ENTITY_DDL = (
    "STRUCT<id: STRING, tripUpdate: STRUCT<"
    "trip: STRUCT<routeId: STRING, scheduleRelationship: STRING, tripId: STRING>, "
    "stopTimeUpdate: ARRAY<STRUCT<arrival: STRUCT<time: STRING>, departure: STRUCT<time: STRING>, "
    "scheduleRelationship: STRING, stopId: STRING, stopSequence: BIGINT>>>>"
)

ENTITY_DDL = {"vehicle": VEHICLE_ENTITY_DDL, "alert": ALERT_ENTITY_DDL, "trip": TRIP_ENTITY_DDL}

# Feed names as published, and the short kind used for layouts and listings.
FEED_KINDS = {"vehicle_positions": "vehicle", "service_alerts": "alert", "trip_updates": "trip"}


def snapshot_schema(kind: str) -> StructType:
    """Schema of one snapshot file of a feed kind: ``header`` and ``entity``."""
    if kind not in ENTITY_DDL:
        raise ValueError(f"unknown feed kind {kind!r}; expected one of {sorted(ENTITY_DDL)}")
    return StructType.fromDDL(f"header {HEADER_DDL}, entity ARRAY<{ENTITY_DDL[kind]}>")


def bronze_schema(kind: str = "vehicle") -> StructType:
    """Append-only bronze table: feed, file name and the snapshot as parsed.  No validity columns."""
    return StructType.fromDDL(
        f"data_id STRING, file_name STRING, header {HEADER_DDL}, entity ARRAY<{ENTITY_DDL[kind]}>")


FLAT_POSITION_DDL = (
    "entity_id STRING, trip_id STRING, vehicle_id STRING, snapshot_ts TIMESTAMP_NTZ, "
    "position_update_ts TIMESTAMP_NTZ, vehicle_latitude DOUBLE, vehicle_longitude DOUBLE"
)

HISTORY_BOUNDS_DDL = "__START_AT TIMESTAMP, __END_AT TIMESTAMP"

VEHICLE_HISTORY_DDL = f"data_id STRING, {FLAT_POSITION_DDL}, {HISTORY_BOUNDS_DDL}"

# Column comments of the vehicle history table.
VEHICLE_HISTORY_COMMENTS = {
    "data_id": "Feed id the snapshot came from",
    "entity_id": "Entity id as published; usually the trip id",
    "trip_id": "Trip the vehicle served (key part)",
    "vehicle_id": "Vehicle id (key part)",
    "snapshot_ts": "Snapshot header time as America/Edmonton wall clock",
    "position_update_ts": "Position time as America/Edmonton wall clock",
    "vehicle_latitude": "WGS84 latitude",
    "vehicle_longitude": "WGS84 longitude",
    "__START_AT": "Version (snapshot instant) from which the row is valid",
    "__END_AT": "Version at which the row stopped being valid; null while current",
}

INGEST_DDL = "update_ts TIMESTAMP, data_id STRING, blob_id STRING, payload VARIANT"
