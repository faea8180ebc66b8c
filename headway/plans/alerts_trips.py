"""Service-alert and trip-update jobs over archived snapshots.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
All work on valid versions of distinct files (see
:func:`headway.operators.snapshots.valid_snapshots`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_ZONE, epoch_to_instant, epoch_to_local
from headway.operators import flatten as fl
from headway.operators import history as hist
from headway.operators.ordered import previous_in_order
from headway.operators.snapshots import valid_snapshots, version_table
from headway.sources.tables import read_snapshots, read_table


def _valid(spark: SparkSession, tables_dir: str, kind: str, distinct: bool = True) -> DataFrame:
    return valid_snapshots(read_snapshots(spark, tables_dir, kind), distinct=distinct)


def flatten_service_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per alert and informed entity, with the first English header text."""
    return fl.flatten_service_alerts(_valid(spark, tables_dir, "alert"))


def alert_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per header or description translation of each alert, text exactly as given."""
    return fl.alert_translations(_valid(spark, tables_dir, "alert"))


def _active_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    periods = fl.alert_periods(_valid(spark, tables_dir, "alert"))
    # When versions disagree on the end of one start, the highest version wins
    # (then the last period in array order).
    latest = F.struct("version", "entity_pos", "period_pos")
    return periods.groupBy("data_id", "alert_id", "start_at").agg(
        F.max_by("end_at", latest).alias("end_at"))


def alert_active_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active periods per alert as instants; a missing end stays open (null)."""
    return _active_periods(spark, tables_dir)


def flatten_trip_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stop time update; times as integer epochs."""
    return fl.flatten_trip_updates(_valid(spark, tables_dir, "trip"))


def latest_stop_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest predicted arrival and departure per trip and stop (first in array order within a version).

    A hash aggregate with ``max_by``: no window, so a busy trip never lands in one sorted partition.
    """
    rows = fl.flatten_trip_updates(_valid(spark, tables_dir, "trip"), with_positions=True)
    order = F.struct(F.col("version"), -F.col("entity_pos"), -F.col("stop_pos"))
    picked = rows.groupBy("data_id", "trip_id", "stop_sequence").agg(
        F.max_by(F.struct("stop_id", "arrival_time", "departure_time", "version"), order).alias("p"))
    return picked.select(
        "data_id", "trip_id", "stop_sequence", "p.stop_id", "p.arrival_time", "p.departure_time", "p.version")


def prediction_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how far each stop's predicted arrival moved across snapshots.

    The previous prediction of a stop comes from an ordered-neighbour lookup in
    day buckets of versions, and the counts from a pre-aggregated groupBy, so a
    stop key shared by many rows (a missing trip id, say) is never ordered in one task.
    """
    rows = fl.flatten_trip_updates(_valid(spark, tables_dir, "trip"), with_positions=True).where(
        F.col("arrival_time").isNotNull())
    key = ["data_id", "trip_id", "stop_sequence"]
    bucket = F.floor(F.col("version") / 86_400)
    staged = previous_in_order(
        rows.select(*key, "version", "entity_pos", "stop_pos", "arrival_time"),
        key, ["version", "entity_pos", "stop_pos"], ["arrival_time"], bucket)
    shift = F.col("arrival_time") - F.col("prev_arrival_time")
    return staged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if(shift != 0).alias("revisions"),
        F.coalesce(F.max(F.abs(shift)), F.lit(0)).cast("bigint").alias("max_shift"),
    )


def cancelled_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips reported ``CANCELED`` with the first and last version and the number of versions."""
    trips = fl.trip_descriptors(_valid(spark, tables_dir, "trip")).where(
        F.col("schedule_relationship") == "CANCELED")
    return trips.groupBy("data_id", "trip_id", "route_id").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count_distinct("version").alias("snapshots"),
    )


def _match_keys(stop_col: str, route_col: str):
    """A stop and a route as two (kind, value) match keys; nulls dropped later."""
    return F.explode(F.array(
        F.struct(F.lit("stop").alias("kind"), F.col(stop_col).alias("value")),
        F.struct(F.lit("route").alias("kind"), F.col(route_col).alias("value")),
    )).alias("__m")


def alerted_stop_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted stop visits at stops or routes under an alert of the same agency active at the version.

    Each visit and each informed entity is expanded into (kind, value) match
    keys, so "same stop or same route" is one equi-join on ``(agency, kind,
    value, day)``: the visits are read once and no OR join is needed.  Alerts
    have a row for each day of their periods that has visits at all, so a
    visit never meets the alerts of other days, however long the history.
    """
    catalog = read_table(spark, tables_dir, "feed_catalog").select("data_id", "agency_id", "feed_name")
    trip_feeds = catalog.where(F.col("feed_name") == "trip_updates").select("data_id", "agency_id")
    alert_feeds = catalog.where(F.col("feed_name") == "service_alerts").select(
        F.col("data_id").alias("alert_data_id"), "agency_id")

    key = ["data_id", "version", "trip_id", "stop_sequence"]
    day = F.floor(F.col("version") / 86_400)
    trips = _valid(spark, tables_dir, "trip")
    days = [row.day for row in trips.select(day.alias("day")).distinct().collect()]  # one value per calendar day
    visits = fl.flatten_trip_updates(trips).join(trip_feeds, "data_id", "inner")
    visit_keys = visits.select(*key, "agency_id", _match_keys("stop_id", "route_id")).select(
        *key, "agency_id", day.alias("day"), F.col("__m.kind").alias("kind"), F.col("__m.value").alias("value"),
    ).where(F.col("value").isNotNull())

    informed = fl.flatten_service_alerts(_valid(spark, tables_dir, "alert")).select(
        F.col("data_id").alias("alert_data_id"), "alert_id", "stop_id", "route_id",
    ).join(alert_feeds, "alert_data_id", "inner")
    alert_keys = informed.select(
        "agency_id", "alert_data_id", "alert_id", _match_keys("stop_id", "route_id"),
    ).select(
        "agency_id", "alert_data_id", "alert_id", F.col("__m.kind").alias("kind"), F.col("__m.value").alias("value"),
    ).where(F.col("value").isNotNull()).distinct()

    def reached(instant: str, by_day):
        return F.col(instant).isNull() | by_day(F.floor(F.unix_seconds(instant) / 86_400))

    periods = _active_periods(spark, tables_dir).withColumnRenamed("data_id", "alert_data_id")
    active_days = F.filter(
        F.lit(days).cast("array<bigint>"),
        lambda d: reached("start_at", lambda first: first <= d) & reached("end_at", lambda last: d <= last))
    active_keys = alert_keys.join(periods, ["alert_data_id", "alert_id"]).withColumn("day", F.explode(active_days))
    at = epoch_to_instant(F.col("version"))
    active = (
        (F.col("start_at").isNull() | (F.col("start_at") <= at))
        & (F.col("end_at").isNull() | (at < F.col("end_at")))
    )
    matched = visit_keys.join(active_keys, ["agency_id", "kind", "value", "day"]).where(active)
    return matched.select(*key, "alert_id").distinct()


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of alerts keyed by alert id; the whole alert is tracked, exactly."""
    valid = _valid(spark, tables_dir, "alert", distinct=False)
    alerts = valid.select("data_id", "version", F.posexplode("entity").alias("pos", "e")).select(
        "data_id", "version", "pos", F.col("e.id").alias("alert_id"), F.col("e.alert").alias("alert"))
    rows = alerts.select(
        "data_id", "version", "alert_id", "pos",
        "alert",
        F.coalesce(F.size("alert.activePeriod"), F.lit(0)).cast("int").alias("period_count"),
        F.coalesce(F.size("alert.informedEntity"), F.lit(0)).cast("int").alias("informed_count"),
        fl.first_translation(F.col("alert.headerText"), "en").alias("header_en"),
    )
    out = hist.type2_history(
        rows, version_table(valid), key_cols=["alert_id"],
        attr_cols=["alert", "period_count", "informed_count", "header_en"],
        prefer=-F.col("pos"),  # the first in array order
        except_cols=["period_count", "informed_count", "header_en"],
    )
    return out.select(
        "data_id", "alert_id", "period_count", "informed_count", "header_en", hist.START, hist.END)


def trip_update_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of per-stop predictions keyed by trip and stop sequence."""
    valid = _valid(spark, tables_dir, "trip", distinct=False)
    rows = fl.flatten_trip_updates(valid, with_positions=True).select(
        "data_id", "version", "trip_id", "stop_sequence", "stop_id", "arrival_time", "departure_time",
        F.col("stop_relationship").alias("schedule_relationship"), "entity_pos", "stop_pos")
    attrs = ["stop_id", "arrival_time", "departure_time", "schedule_relationship"]
    out = hist.type2_history(
        rows,
        version_table(valid), key_cols=["trip_id", "stop_sequence"],
        attr_cols=attrs,
        prefer=F.struct(-F.col("entity_pos"), -F.col("stop_pos")),  # the first in array order
    )
    return out.select("data_id", "trip_id", "stop_sequence", *attrs, hist.START, hist.END)


def alert_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each alert stayed published: first and last version, versions present, still current.

    ``current`` is true when the alert is in the feed's latest valid version.
    """
    valid = _valid(spark, tables_dir, "alert")
    latest = valid.groupBy("data_id").agg(F.max("version").alias("__latest"))
    seen = valid.select("data_id", "version", F.explode("entity.id").alias("alert_id")).where(
        F.col("alert_id").isNotNull())
    spans = seen.groupBy("data_id", "alert_id").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count_distinct("version").alias("versions"),
    )
    return spans.join(latest, "data_id").select(
        "data_id", "alert_id", "first_version", "last_version", "versions",
        (F.col("last_version") == F.col("__latest")).alias("current"))


# Predictions that one task compares with their final ones: it holds them all in memory to sort them.
PREDICTIONS_PER_TASK = 500_000


def prediction_accuracy_by_horizon(
    spark: SparkSession, tables_dir: str, bucket_minutes: int = 5, per_task: int = PREDICTIONS_PER_TASK
) -> DataFrame:
    """How far earlier arrival predictions were from the last one, by how long before arrival they were made.

    For each (trip, stop) the prediction of the highest version is taken as
    final.  Every earlier prediction (version strictly lower) gives an error
    ``arrival_time - final_arrival`` and a horizon ``final_arrival - version``;
    predictions made after the final arrival time are left out.  One row per
    feed and horizon bucket of ``bucket_minutes``: predictions, mean absolute
    error, the 90th percentile of the absolute error (the smallest value whose
    cumulative share reaches 0.9; exact, with memory bounded by the distinct
    error values of a bucket), and the share predicted earlier than the final time.

    Predictions are dealt by trip and stop to as many tasks as their number
    asks for, about ``per_task`` each, so no task grows with the archive.
    """
    key = ["data_id", "trip_id", "stop_sequence"]
    rows = fl.flatten_trip_updates(_valid(spark, tables_dir, "trip"), with_positions=True).where(
        "arrival_time is not null and trip_id is not null and stop_sequence is not null").select(
        *key, "version", "entity_pos", "stop_pos", "arrival_time")
    tasks = max(1, math.ceil(rows.count() / per_task))
    order = F.struct(F.col("version"), -F.col("entity_pos"), -F.col("stop_pos"))
    final = F.max_by(F.struct("version", "arrival_time"), order).over(Window.partitionBy(*key))
    joined = rows.repartition(tasks, *key).withColumn("__final", final).where(
        F.col("version") < F.col("__final.version"))
    horizon = F.col("__final.arrival_time") - F.col("version")
    error = F.col("arrival_time") - F.col("__final.arrival_time")
    staged = joined.where(horizon >= 0).select(
        "data_id",
        (F.floor(horizon / (60 * bucket_minutes)) * bucket_minutes).cast("int").alias("horizon_min"),
        error.alias("error_s"),
    )
    return staged.groupBy("data_id", "horizon_min").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(F.abs("error_s")).alias("mean_abs_error_s"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY abs(error_s))").cast("bigint").alias("p90_abs_error_s"),
        F.avg((F.col("error_s") < 0).cast("double")).alias("early_share"),
    )


def alert_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of predicted stop visits under an active alert, per agency and UTC day of the snapshot.

    A visit is one (feed, version, trip, stop sequence); it is covered when
    :func:`alerted_stop_visits` lists it for at least one alert.
    """
    key = ["data_id", "version", "trip_id", "stop_sequence"]
    catalog = read_table(spark, tables_dir, "feed_catalog").select("data_id", "agency_id")
    visits = fl.flatten_trip_updates(_valid(spark, tables_dir, "trip")).select(*key).distinct()
    covered = alerted_stop_visits(spark, tables_dir).select(*key).distinct().withColumn("__covered", F.lit(1))
    marked = visits.join(covered, key, "left").join(catalog, "data_id", "inner")
    day = F.date_from_unix_date(F.floor(F.col("version") / 86_400).cast("int"))
    return marked.groupBy("agency_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("__covered").alias("alerted_visits"),
    ).withColumn("share", F.col("alerted_visits") / F.col("visits"))


def route_headways(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How regularly each route serves each stop: time between consecutive arrivals, per local day.

    The newest prediction of a trip's stop stands as its arrival.
    ``mean_wait_s`` is what passengers who come at random wait on average: the
    squared headways over twice their sum.
    """
    valid = valid_snapshots(read_table(spark, tables_dir, "trip_bursts"))
    rows = fl.flatten_trip_updates(valid).where("trip_id is not null and stop_sequence is not null")
    newest = rows.groupBy("data_id", "trip_id", "stop_sequence").agg(
        F.max(F.struct("version", "arrival_time", "stop_id", "route_id")).alias("p"))
    key = ["data_id", "route_id", "stop_id", "day"]
    arrivals = newest.select("data_id", "p.*").where("arrival_time is not null and stop_id is not null").withColumn(
        "day", epoch_to_local("arrival_time", zone).cast("date"))
    # Hours as buckets: a missing route may hold a large share of a day's arrivals.
    placed = previous_in_order(arrivals, key, "arrival_time", ["arrival_time"], F.floor(F.col("arrival_time") / 3600))
    headway = F.col("arrival_time") - F.col("prev_arrival_time")
    seconds = headway.cast("double")
    return placed.groupBy(*key).agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.avg(headway).alias("mean_headway_s"),
        F.max(headway).alias("max_headway_s"),
        F.try_divide(F.sum(seconds * seconds), 2 * F.sum(seconds)).alias("mean_wait_s"),
    )


def ghost_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips that riders see predicted but that no vehicle reports serving, per agency, route and UTC hour.

    Cancelled trips do not count, nor do hours without any vehicle file of the
    agency.  Trips and vehicles meet in one aggregate by agency, hour and trip.
    """
    agencies = read_table(spark, tables_dir, "feed_catalog").select("data_id", "agency_id")
    hour = epoch_to_instant(F.floor(F.col("version") / 3600) * 3600).alias("hour")
    vehicles = valid_snapshots(read_table(spark, tables_dir, "vehicle_bursts"), distinct=False).join(agencies, "data_id")
    trips = valid_snapshots(read_table(spark, tables_dir, "trip_bursts"), distinct=False).join(agencies, "data_id")
    predicted = trips.select("agency_id", hour, F.explode("entity.tripUpdate.trip").alias("trip")).select(
        "agency_id", "hour", F.col("trip.tripId").alias("trip_id"), F.struct(F.col("trip.routeId").alias("route_id")).alias("route"),
        F.coalesce(F.col("trip.scheduleRelationship") == "CANCELED", F.lit(False)).alias("cancelled"), F.lit(False).alias("served"))
    served = vehicles.select("agency_id", hour, F.explode("entity.vehicle.trip.tripId").alias("trip_id")).select(
        "*", F.lit(None).cast(predicted.schema["route"].dataType).alias("route"), F.lit(False).alias("cancelled"), F.lit(True).alias("served"))
    each = predicted.unionByName(served).where("trip_id is not null").groupBy("agency_id", "hour", "trip_id").agg(
        F.collect_set("route").alias("routes"), F.max("cancelled").alias("cancelled"), F.max("served").alias("served"))
    watched = vehicles.select("agency_id", hour).distinct()
    counted = each.where(~F.col("cancelled")).join(watched, ["agency_id", "hour"], "left_semi").select(
        "agency_id", "hour", F.explode("routes").alias("route"), "served")
    return counted.groupBy("agency_id", F.col("route.route_id").alias("route_id"), "hour").agg(
        F.count(F.lit(1)).alias("predicted"), F.count_if("served").alias("tracked"),
        F.count_if(~F.col("served")).alias("ghosts"))
