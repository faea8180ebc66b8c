"""Vehicle-position jobs over archived vehicle snapshots.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from headway.functions.time import DEFAULT_ZONE, epoch_to_instant
from headway.operators import history as hist
from headway.operators.flatten import FLAT_POSITION_COLUMNS, flatten_vehicle_positions as _flatten
from headway.operators.flatten import vehicle_observations
from headway.operators.intervals import FiledHistory
from headway.operators.ordered import next_in_order
from headway.operators.places import great_circle_m
from headway.operators.snapshots import DAY_SECONDS, valid_snapshots, version_table
from headway.plans.alerts_trips import alert_active_periods
from headway.sources.tables import materialize, read_snapshots, read_table, run_dir

VEHICLE_KEYS = ["trip_id", "vehicle_id"]
STALE_AFTER_S = 120


def _prefer_latest_position():
    # Greatest (position time, entity id, latitude, longitude) wins; nulls lowest.
    return F.struct("position_update_ts", "entity_id", "vehicle_latitude", "vehicle_longitude")


def flatten_vehicle_positions(
    spark: SparkSession, tables_dir: str, view_name: str | None = "flattened_vehicle_positions",
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Where each vehicle was in each snapshot, in local time; published as a temporary view."""
    flat = _flatten(read_snapshots(spark, tables_dir, "vehicle"), zone)
    if view_name:
        flat.createOrReplaceTempView(view_name)
    return flat


def valid_vehicle_rows(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE):
    """Flat rows of valid versions (copies kept; history dedups by key) and the version table."""
    valid = valid_snapshots(read_snapshots(spark, tables_dir, "vehicle"), distinct=False)
    return vehicle_observations(valid, zone), version_table(valid)


def _distinct_vehicle_rows(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Flat rows of valid, distinct snapshot files."""
    return vehicle_observations(
        valid_snapshots(read_snapshots(spark, tables_dir, "vehicle")), zone)


def vehicle_history(
    spark: SparkSession, tables_dir: str, track: str = "all", zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Type-2 history of flat vehicle positions keyed by ``(data_id, trip_id, vehicle_id)``.

    ``track="all"`` tracks every flat column (each observation opens a row);
    ``track="position"`` tracks latitude and longitude only.
    """
    rows, versions = valid_vehicle_rows(spark, tables_dir, zone)
    attrs = ["entity_id", "snapshot_ts", "position_update_ts", "vehicle_latitude", "vehicle_longitude"]
    except_cols = [] if track == "all" else ["entity_id", "snapshot_ts", "position_update_ts"]
    out = hist.type2_history(
        rows, versions, key_cols=VEHICLE_KEYS, attr_cols=attrs, except_cols=except_cols,
        prefer=_prefer_latest_position())
    return out.select("data_id", *FLAT_POSITION_COLUMNS, hist.START, hist.END)


def vehicle_position_history(
    spark: SparkSession, tables_dir: str, table: str | None = "vehicle_position_history",
    location: str | None = None,
) -> DataFrame:
    """History with every column tracked, written to the declared history table and read back.

    The table is declared with an explicit schema and column comments at
    ``location`` (default: a fresh folder under ``spark.checkpoint.dir``).
    With ``table=None`` the history is returned without writing.
    """
    history = vehicle_history(spark, tables_dir, "all")
    if table is None:
        return history
    from headway.sources.history_table import create_history_table, write_history

    create_history_table(spark, table, location or run_dir(spark, "vehicle_position_history"))
    write_history(history, table)
    return spark.read.table(table)


def vehicle_position_history_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History tracking position only: repeated observations at one place extend one interval."""
    return vehicle_history(spark, tables_dir, "position")


def scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generic type-2 history keyed by ``(data_id, vehicle_id)``; trip and entity ids untracked."""
    rows, versions = valid_vehicle_rows(spark, tables_dir)
    attrs = ["trip_id", "entity_id", "snapshot_ts", "position_update_ts",
             "vehicle_latitude", "vehicle_longitude"]
    # Greatest (position time, trip id) wins, nulls lowest; the remaining
    # columns only make the choice deterministic when those two tie.
    prefer = F.struct("position_update_ts", "trip_id", "entity_id", "vehicle_latitude", "vehicle_longitude")
    out = hist.type2_history(
        rows, versions, key_cols=["vehicle_id"], attr_cols=attrs,
        except_cols=["trip_id", "entity_id"], prefer=prefer)
    return out.select("data_id", "vehicle_id", *attrs, hist.START, hist.END)


def file_history(spark: SparkSession, tables_dir: str, path: str | None = None) -> FiledHistory:
    """Store the vehicle history by time below ``path`` (default: a fresh folder under the shared folder)."""
    filed = FiledHistory(spark, path or run_dir(spark, "filed_history"))
    filed.write(vehicle_history(spark, tables_dir, "all"))
    return filed


def fleet_at_alert_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each agency's vehicles were when each of its alerts took effect.

    The history is filed by time once; each distinct start of an agency is
    looked up in it once, however many alerts begin then.
    """
    catalog = read_table(spark, tables_dir, "feed_catalog").select("data_id", "agency_id", "feed_name")
    fleets = catalog.where("feed_name = 'vehicle_positions'").select("agency_id", "data_id")
    starts = materialize(
        alert_active_periods(spark, tables_dir).where("start_at is not null")
        .join(catalog.drop("feed_name"), "data_id")
        .select(F.col("data_id").alias("alert_feed"), "alert_id", "start_at", "agency_id"), "alert_starts")
    asked = starts.select("agency_id", "start_at").distinct().join(fleets, "agency_id")
    fleet = file_history(spark, tables_dir).at_each(asked, "start_at", ["data_id"])
    return starts.join(fleet, ["agency_id", "start_at"]).select(
        "alert_feed", "alert_id", "start_at", "data_id", *VEHICLE_KEYS,
        "vehicle_latitude", "vehicle_longitude", F.col(hist.START).alias("seen_at"))


def history_as_of(
    spark: SparkSession, tables_dir: str, instant: str | None = None, filed: FiledHistory | None = None
) -> DataFrame:
    """State of every vehicle key at ``instant`` (default: the latest version of any feed).

    With a ``filed`` history (:func:`file_history`) and an instant, only the
    part of it around that instant is read.
    """
    if filed and instant is not None:
        return filed.as_of(instant).select(
            "data_id", "trip_id", "vehicle_id", "vehicle_latitude", "vehicle_longitude", hist.START)
    history = vehicle_history(spark, tables_dir, "all")
    if instant is None:
        valid = valid_snapshots(read_snapshots(spark, tables_dir, "vehicle"), distinct=False)
        t = valid.agg(epoch_to_instant(F.max("version")).alias("t"))
        history = history.crossJoin(F.broadcast(t))  # a single row
        current = hist.as_of(history, F.col("t")).drop("t")
    else:
        current = hist.as_of(history, instant)
    return current.select(
        "data_id", "trip_id", "vehicle_id", "vehicle_latitude", "vehicle_longitude", hist.START)


def history_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates (position changed) and deletes per key and version."""
    history = vehicle_history(spark, tables_dir, "position")
    return hist.change_log(history, ["data_id", *VEHICLE_KEYS])


def history_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Defects of the vehicle history; a correct history gives no rows."""
    return hist.integrity_violations(
        vehicle_position_history(spark, tables_dir), ["data_id", *VEHICLE_KEYS])


def position_staleness(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per feed and local hour of the snapshot: how old positions are relative to it."""
    rows = _distinct_vehicle_rows(spark, tables_dir, zone).where(
        F.col("header_epoch").isNotNull() & F.col("position_epoch").isNotNull())
    rows = rows.select(
        "data_id", F.hour("snapshot_ts").alias("hour"),
        (F.col("header_epoch") - F.col("position_epoch")).alias("age"))
    return rows.groupBy("data_id", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("age").alias("mean_age"),
        F.max("age").alias("max_age"),
        F.count_if(F.col("age") > STALE_AFTER_S).alias("stale"),
    )


def _position_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One position per (feed, vehicle, position epoch); the greatest latitude, then longitude, wins."""
    rows = _distinct_vehicle_rows(spark, tables_dir).where(
        F.col("vehicle_id").isNotNull() & F.col("position_epoch").isNotNull()
        & F.col("vehicle_latitude").isNotNull() & F.col("vehicle_longitude").isNotNull())
    return rows.groupBy("data_id", "vehicle_id", "position_epoch").agg(
        F.max(F.struct("vehicle_latitude", "vehicle_longitude")).alias("p"))


def _consecutive_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each position with the vehicle's next one (ordered per vehicle in day buckets of epochs)."""
    points = _position_points(spark, tables_dir)
    bucket = F.floor(F.col("position_epoch") / DAY_SECONDS)
    pairs = next_in_order(
        points, ["data_id", "vehicle_id"], "position_epoch", ["position_epoch", "p"], bucket)
    return pairs.where(F.col("next_position_epoch").isNotNull()).select(
        "data_id", "vehicle_id",
        F.col("position_epoch").alias("from_epoch"), F.col("next_position_epoch").alias("to_epoch"),
        F.col("p").alias("a"), F.col("next_p").alias("b"))


def vehicle_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance (haversine) and speed of each vehicle between consecutive observed positions."""
    pairs = _consecutive_points(spark, tables_dir)
    meters = great_circle_m(
        F.col("a.vehicle_latitude"), F.col("a.vehicle_longitude"),
        F.col("b.vehicle_latitude"), F.col("b.vehicle_longitude"))
    return pairs.select(
        "data_id", "vehicle_id", "from_epoch", "to_epoch", meters.alias("meters"),
    ).withColumn("speed_mps", F.col("meters") / (F.col("to_epoch") - F.col("from_epoch")))


def vehicle_trip_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive feed versions in which a vehicle served the same trip.

    Gaps and islands per vehicle and trip; a vehicle seen with two trips in one
    version has a run for each.  A vehicle has about one row per snapshot of
    its feed, so its window partition holds only its own observations (a small
    share of the feed's rows, however large the feed); rows without a vehicle
    id are left out before the shuffle.
    """
    valid = valid_snapshots(read_snapshots(spark, tables_dir, "vehicle"))
    versions = version_table(valid).select("data_id", "version", "prev_version")
    rows = vehicle_observations(valid).where(F.col("vehicle_id").isNotNull()).select(
        "data_id", "vehicle_id", "trip_id", "version")
    rows = rows.join(versions, ["data_id", "version"], "inner")
    w = Window.partitionBy("data_id", "vehicle_id", "trip_id").orderBy("version")
    last_version = F.lag("version").over(w)
    consecutive = (last_version == F.col("version")) | (last_version == F.col("prev_version"))
    opens = last_version.isNull() | ~consecutive
    runs = rows.withColumn("__opens", opens.cast("int")).withColumn(
        "__run", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy("data_id", "vehicle_id", "trip_id", "__run").agg(
        F.min("version").alias("first_version"),
        F.max("version").alias("last_version"),
        F.count(F.lit(1)).alias("observations"),
    ).drop("__run")


def _utc_day(epoch_col):
    return F.date_from_unix_date(F.floor(F.col(epoch_col) / 86_400).cast("int"))


def approx_distinct_vehicles(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimates of distinct vehicles and trips per feed and UTC day."""
    valid = valid_snapshots(read_snapshots(spark, tables_dir, "vehicle"), distinct=False)
    rows = vehicle_observations(valid).where(F.col("header_epoch").isNotNull())
    return rows.groupBy("data_id", _utc_day("header_epoch").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles"),
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
    )


def approx_age_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of position age per feed (rank error 1/accuracy)."""
    rows = _distinct_vehicle_rows(spark, tables_dir).where(
        F.col("header_epoch").isNotNull() & F.col("position_epoch").isNotNull())
    q = F.percentile_approx(F.col("header_epoch") - F.col("position_epoch"), [0.5, 0.95], accuracy)
    return rows.groupBy("data_id").agg(q.alias("q")).select(
        "data_id", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def position_grid_density(spark: SparkSession, tables_dir: str, cells_per_degree: int = 100) -> DataFrame:
    """Observations and distinct vehicles per grid cell of 1/cells_per_degree degrees."""
    rows = _distinct_vehicle_rows(spark, tables_dir).where(
        F.col("vehicle_latitude").isNotNull() & F.col("vehicle_longitude").isNotNull())
    cells = rows.select(
        "data_id", "vehicle_id",
        F.floor(F.col("vehicle_latitude") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("vehicle_longitude") * cells_per_degree).cast("int").alias("cell_lon"),
    )
    return cells.groupBy("data_id", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def duplicate_keys_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys ``(trip_id, vehicle_id)`` that occur more than once within one snapshot file."""
    rows = _distinct_vehicle_rows(spark, tables_dir)
    grouped = rows.groupBy("path", "data_id", "version", "trip_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.count_distinct(F.struct(*FLAT_POSITION_COLUMNS)) == 1).alias("identical"),
    )
    return grouped.where("copies > 1").select(
        "data_id", "version", "trip_id", "vehicle_id", "copies", "identical")


def vehicle_reporting_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 300) -> DataFrame:
    """Silences: consecutive position reports of a vehicle more than ``min_gap_s`` seconds apart.

    Uses the same deduplicated positions as the segments; one row per gap with
    its bounds and length.
    """
    pairs = _consecutive_points(spark, tables_dir)
    return pairs.where(F.col("to_epoch") - F.col("from_epoch") > min_gap_s).select(
        "data_id", "vehicle_id", "from_epoch", "to_epoch",
        (F.col("to_epoch") - F.col("from_epoch")).alias("gap_s"))
