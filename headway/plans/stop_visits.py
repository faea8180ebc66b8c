"""Vehicles at stops: what positions and stop lists together tell about trips under way.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
They work on close-up recordings (``vehicle_bursts``, ``trip_bursts``), where a
vehicle reports often enough to be seen halting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_ZONE, epoch_seconds, epoch_to_instant, epoch_to_local
from headway.operators.flatten import flatten_trip_updates
from headway.operators.ordered import previous_in_order
from headway.operators.places import great_circle_m, near_places
from headway.operators.snapshots import valid_snapshots
from headway.sources.tables import read_table


def _of_agencies(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Valid files of a recording with their agency.  Listed copies stay: all uses reduce rows to distinct ones."""
    agencies = read_table(spark, tables_dir, "feed_catalog").select("data_id", "agency_id")
    return valid_snapshots(read_table(spark, tables_dir, table), distinct=False).join(agencies, "data_id")


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle reports with a position and an integer time."""
    vehicle = F.col("v")
    return _of_agencies(spark, tables_dir, "vehicle_bursts").select("agency_id", F.explode("entity.vehicle").alias("v")).select(
        "agency_id", vehicle["vehicle"]["id"].alias("vehicle_id"), vehicle["trip"]["tripId"].alias("trip_id"),
        epoch_seconds(vehicle["timestamp"]).alias("at"),
        vehicle["position"]["latitude"].alias("latitude"), vehicle["position"]["longitude"].alias("longitude"),
    ).where("at is not null and latitude is not null and longitude is not null")


def _stops(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stops").where("latitude is not null and longitude is not null").select(
        "agency_id", "stop_id", "stop_key", "latitude", "longitude")


def vehicle_dwell_at_stops(spark: SparkSession, tables_dir: str, radius_m: float = 50.0, longest_pause_s: int = 300) -> DataFrame:
    """Seconds that vehicles spent at the stops of their trips, per stop and UTC hour.

    A vehicle is at a stop when its trip's updates announce the stop and it
    reports from within ``radius_m``.  Two reports in a row from one stop count
    the time between them, in the hour of the earlier, unless they are more
    than ``longest_pause_s`` apart.  Repeated reports of one time count once.
    """
    reports = _reports(spark, tables_dir).where("vehicle_id is not null").groupBy("agency_id", "vehicle_id", "at").agg(
        F.max(F.struct("trip_id", "latitude", "longitude")).alias("p")).select("agency_id", "vehicle_id", "at", "p.*")
    steps = previous_in_order(
        reports, ["agency_id", "vehicle_id"], "at", ["at", "trip_id", "latitude", "longitude"], F.floor(F.col("at") / 86_400))
    steps = steps.where(F.col("at") - F.col("prev_at") <= longest_pause_s)
    updates = _of_agencies(spark, tables_dir, "trip_bursts").select("agency_id", F.explode("entity.tripUpdate").alias("u")).select(
        "agency_id", F.col("u.trip.tripId").alias("trip_id"), F.explode("u.stopTimeUpdate.stopId").alias("stop_id"))
    announced = updates.distinct().join(_stops(spark, tables_dir), ["agency_id", "stop_id"])
    stayed = near_places(steps, announced, radius_m, ["agency_id", "trip_id"]).where(
        great_circle_m(*map(F.col, ("prev_latitude", "prev_longitude", "place_latitude", "place_longitude"))) <= radius_m)
    # The vehicle may have changed its trip while it stood there: the earlier one must call at the stop too.
    same = F.col("prev_trip_id") == F.col("trip_id")
    changed = stayed.where(~same).join(
        announced.select("agency_id", F.col("trip_id").alias("prev_trip_id"), "stop_key"), ["agency_id", "prev_trip_id", "stop_key"], "left_semi")
    hour = epoch_to_instant(F.floor(F.col("prev_at") / 3600) * 3600)
    return stayed.where(same).unionByName(changed).groupBy("stop_key", "agency_id", "stop_id", hour.alias("hour")).agg(
        F.count_distinct("vehicle_id").alias("vehicles"), F.sum(F.col("at") - F.col("prev_at")).alias("dwell_s"))


def observed_arrivals(spark: SparkSession, tables_dir: str, radius_m: float = 50.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """When each trip was first seen at each of its stops: agency_id, trip_id, day, stop_id, observed.

    A trip is one trip id on one local day.  A trip that is first seen at the
    stop may have been there for long, so it has no arrival there; nor has a
    stop that the trip calls at more than once.
    """
    def day(seconds: str):
        return epoch_to_local(seconds, zone).cast("date").alias("day")

    trip = ["agency_id", "trip_id", "day"]
    reports = _reports(spark, tables_dir).where("trip_id is not null").select("*", day("at"))
    calls = flatten_trip_updates(_of_agencies(spark, tables_dir, "trip_bursts").drop("data_id").withColumnRenamed("agency_id", "data_id"))
    calls = calls.withColumnRenamed("data_id", "agency_id").where("trip_id is not null and stop_id is not null")
    once = calls.select("*", day("version")).groupBy(*trip, "stop_id").agg(
        F.min(F.struct("stop_sequence")).alias("low"), F.max(F.struct("stop_sequence")).alias("high")
    ).where(F.col("low").eqNullSafe(F.col("high"))).select(*trip, "stop_id")
    places = once.join(_stops(spark, tables_dir).drop("stop_key"), ["agency_id", "stop_id"])
    first_there = near_places(reports, places, radius_m, trip).groupBy(*trip, "stop_id").agg(F.min("at").alias("observed"))
    first_seen = reports.groupBy(*trip).agg(F.min("at").alias("first_seen"))
    return first_there.join(first_seen, trip).where("first_seen < observed").drop("first_seen")


def observed_arrival_error(spark: SparkSession, tables_dir: str, radius_m: float = 50.0, zone: str = DEFAULT_ZONE) -> DataFrame:
    """How far predicted arrivals were from those seen, per agency, route and whole minutes ahead."""
    files = _of_agencies(spark, tables_dir, "trip_bursts").drop("data_id").withColumnRenamed("agency_id", "data_id")
    predictions = flatten_trip_updates(files).where("arrival_time is not null").select(
        F.col("data_id").alias("agency_id"), "trip_id", epoch_to_local("version", zone).cast("date").alias("day"),
        "route_id", "version", "stop_id", "arrival_time").distinct()
    compared = predictions.join(observed_arrivals(spark, tables_dir, radius_m, zone), ["agency_id", "trip_id", "day", "stop_id"]).where(
        "version < observed")
    error = F.col("arrival_time") - F.col("observed")
    ahead = F.floor((F.col("observed") - F.col("version")) / 60)
    return compared.groupBy("agency_id", "route_id", ahead.alias("minutes_ahead")).agg(
        F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error_s"), F.avg(F.abs(error)).alias("mean_abs_error_s"))
