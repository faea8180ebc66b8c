"""Nested feed snapshots to flat rows.

Each function is a ``DataFrame -> DataFrame`` step usable with ``df.transform``.
All are narrow (no shuffle): one ``Generate`` and one ``Project`` over the
scan, so Catalyst prunes the nested columns it does not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_ZONE, epoch_seconds, epoch_to_instant, epoch_to_local

FLAT_POSITION_COLUMNS = [
    "entity_id", "trip_id", "vehicle_id", "snapshot_ts", "position_update_ts",
    "vehicle_latitude", "vehicle_longitude",
]


def explode_entities(snapshots: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per entity with its 0-based position ``pos``; null or empty arrays give no row."""
    return snapshots.select(*keep, F.posexplode("entity").alias("pos", "e")).select(
        *keep, "pos", F.col("e.id").alias("entity_id"))


def vehicle_position_columns(e: Column, header_ts: Column, zone: str) -> list[Column]:
    """The seven flat position columns of one vehicle entity."""
    return [
        e["id"].alias("entity_id"),
        e["vehicle"]["trip"]["tripId"].alias("trip_id"),
        e["vehicle"]["vehicle"]["id"].alias("vehicle_id"),
        epoch_to_local(header_ts, zone).alias("snapshot_ts"),
        epoch_to_local(e["vehicle"]["timestamp"], zone).alias("position_update_ts"),
        e["vehicle"]["position"]["latitude"].alias("vehicle_latitude"),
        e["vehicle"]["position"]["longitude"].alias("vehicle_longitude"),
    ]


def flatten_vehicle_positions(
    snapshots: DataFrame, zone: str = DEFAULT_ZONE, keep: Sequence[str] = ()
) -> DataFrame:
    """One row per vehicle entity, no filter or dedup; times as wall clock in ``zone``.

    ``keep`` carries snapshot-level columns (such as ``data_id`` and ``version``).
    """
    exploded = snapshots.select(
        *keep, F.col("header.timestamp").alias("__header_ts"), F.explode("entity").alias("__e"))
    return exploded.select(
        *keep, *vehicle_position_columns(F.col("__e"), F.col("__header_ts"), zone))


def vehicle_observations(snapshots: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Flat vehicle rows of snapshots that carry ``data_id``/``version``, with integer epochs kept.

    Adds ``pos`` (array position), ``header_epoch`` and ``position_epoch`` next
    to the flat position columns.
    """
    exploded = snapshots.select(
        "data_id", "version", "path", F.col("header.timestamp").alias("__header_ts"),
        F.posexplode("entity").alias("pos", "__e"))
    e = F.col("__e")
    return exploded.select(
        "data_id", "version", "path", "pos",
        *vehicle_position_columns(e, F.col("__header_ts"), zone),
        epoch_seconds("__header_ts").alias("header_epoch"),
        epoch_seconds(e["vehicle"]["timestamp"]).alias("position_epoch"),
    )


def first_translation(translated: Column, language: str) -> Column:
    """Text of the first translation in ``language`` (exact match), else null."""
    matches = F.filter(translated["translation"], lambda t: t["language"] == F.lit(language))
    return F.try_element_at(matches, F.lit(1))["text"]


def flatten_service_alerts(snapshots: DataFrame, language: str = "en") -> DataFrame:
    """One row per alert entity and informed entity (an alert with none gives one row of nulls)."""
    alerts = snapshots.select("data_id", "version", F.explode("entity").alias("__e"))
    alerts = alerts.select(
        "data_id", "version",
        F.col("__e.id").alias("alert_id"),
        first_translation(F.col("__e.alert.headerText"), language).alias("header_en"),
        F.explode_outer("__e.alert.informedEntity").alias("__ie"),
    )
    return alerts.select(
        "data_id", "version", "alert_id",
        F.col("__ie.agencyId").alias("agency_id"),
        F.col("__ie.routeId").alias("route_id"),
        F.col("__ie.stopId").alias("stop_id"),
        "header_en",
    )


def alert_translations(snapshots: DataFrame) -> DataFrame:
    """One row per header or description translation, text kept exactly; ``chars`` counts code points."""
    alerts = snapshots.select("data_id", "version", F.explode("entity").alias("__e"))
    parts = F.array(
        F.struct(F.lit("header").alias("part"), F.col("__e.alert.headerText.translation").alias("tr")),
        F.struct(F.lit("description").alias("part"), F.col("__e.alert.descriptionText.translation").alias("tr")),
    )
    per_part = alerts.select(
        "data_id", "version", F.col("__e.id").alias("alert_id"), F.inline(parts))
    rows = per_part.select(
        "data_id", "version", "alert_id", "part", F.explode("tr").alias("__t"))
    return rows.select(
        "data_id", "version", "alert_id", "part",
        F.col("__t.language").alias("language"),
        F.col("__t.text").alias("text"),
        F.char_length("__t.text").cast("int").alias("chars"),
    )


def alert_periods(snapshots: DataFrame) -> DataFrame:
    """Every active period of every alert, with ``start_at``/``end_at`` instants and array positions."""
    alerts = snapshots.select(
        "data_id", "version", F.posexplode("entity").alias("__pos", "__e"))
    periods = alerts.select(
        "data_id", "version", "__pos", F.col("__e.id").alias("alert_id"),
        F.posexplode("__e.alert.activePeriod").alias("__ppos", "__p"))
    return periods.select(
        "data_id", "version", "alert_id",
        epoch_to_instant("__p.start").alias("start_at"),
        epoch_to_instant("__p.end").alias("end_at"),
        F.col("__pos").alias("entity_pos"), F.col("__ppos").alias("period_pos"),
    )


def flatten_trip_updates(snapshots: DataFrame, with_positions: bool = False) -> DataFrame:
    """One row per stop time update; a trip without updates (for example cancelled) gives none."""
    trips = snapshots.select(
        "data_id", "version", F.posexplode("entity").alias("entity_pos", "__e"))
    stops = trips.select(
        "data_id", "version", "entity_pos",
        F.col("__e.tripUpdate.trip").alias("__trip"),
        F.posexplode("__e.tripUpdate.stopTimeUpdate").alias("stop_pos", "__s"))
    cols = [
        "data_id", "version",
        F.col("__trip.tripId").alias("trip_id"),
        F.col("__trip.routeId").alias("route_id"),
        F.col("__trip.scheduleRelationship").alias("trip_relationship"),
        F.col("__s.stopSequence").alias("stop_sequence"),
        F.col("__s.stopId").alias("stop_id"),
        F.col("__s.scheduleRelationship").alias("stop_relationship"),
        epoch_seconds("__s.arrival.time").alias("arrival_time"),
        epoch_seconds("__s.departure.time").alias("departure_time"),
    ]
    if with_positions:
        cols += ["entity_pos", "stop_pos"]
    return stops.select(*cols)


def trip_descriptors(snapshots: DataFrame) -> DataFrame:
    """One row per trip update entity: trip id, route and schedule relationship."""
    trips = snapshots.select("data_id", "version", F.explode("entity").alias("__e"))
    return trips.select(
        "data_id", "version",
        F.col("__e.tripUpdate.trip.tripId").alias("trip_id"),
        F.col("__e.tripUpdate.trip.routeId").alias("route_id"),
        F.col("__e.tripUpdate.trip.scheduleRelationship").alias("schedule_relationship"),
    )
