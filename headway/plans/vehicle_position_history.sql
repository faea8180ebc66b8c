-- Type-2 history of flat vehicle positions per feed, every column tracked.
WITH files AS (SELECT * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, header.timestamp AS hts, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
versions AS (
  SELECT data_id, version, lead(version) OVER (PARTITION BY data_id ORDER BY version) AS next_version
  FROM (SELECT DISTINCT data_id, version FROM valid)
),
e AS (SELECT data_id, version, hts, unnest(entity) AS e FROM valid),
flat AS (
  SELECT data_id, version, e.id AS entity_id, e.vehicle.trip.tripId AS trip_id, e.vehicle.vehicle.id AS vehicle_id,
    CASE WHEN regexp_full_match(trim(hts), '[+-]?[0-9]+')
         THEN timezone('America/Edmonton', to_timestamp(CAST(trim(hts) AS BIGINT))) END AS snapshot_ts,
    CASE WHEN regexp_full_match(trim(e.vehicle.timestamp), '[+-]?[0-9]+')
         THEN timezone('America/Edmonton', to_timestamp(CAST(trim(e.vehicle.timestamp) AS BIGINT))) END AS position_update_ts,
    e.vehicle.position.latitude AS vehicle_latitude, e.vehicle.position.longitude AS vehicle_longitude
  FROM e
),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY data_id, trip_id, vehicle_id, version
      ORDER BY position_update_ts DESC NULLS LAST, entity_id DESC NULLS LAST,
               vehicle_latitude DESC NULLS LAST, vehicle_longitude DESC NULLS LAST) AS rn
    FROM flat) WHERE rn = 1
),
j AS (SELECT d.*, v.next_version FROM dedup d JOIN versions v USING (data_id, version)),
w AS (
  SELECT *,
    lag(next_version) OVER k AS prev_next,
    lag(entity_id) OVER k AS p_entity, lag(snapshot_ts) OVER k AS p_snap, lag(position_update_ts) OVER k AS p_pos,
    lag(vehicle_latitude) OVER k AS p_lat, lag(vehicle_longitude) OVER k AS p_lon
  FROM j WINDOW k AS (PARTITION BY data_id, trip_id, vehicle_id ORDER BY version)
),
r AS (
  SELECT *, sum(CASE WHEN prev_next IS NULL OR prev_next <> version OR entity_id IS DISTINCT FROM p_entity OR snapshot_ts IS DISTINCT FROM p_snap OR position_update_ts IS DISTINCT FROM p_pos OR vehicle_latitude IS DISTINCT FROM p_lat OR vehicle_longitude IS DISTINCT FROM p_lon THEN 1 ELSE 0 END)
    OVER (PARTITION BY data_id, trip_id, vehicle_id ORDER BY version ROWS UNBOUNDED PRECEDING) AS run
  FROM w
)
SELECT data_id, arg_max_null(entity_id, version) AS entity_id, trip_id, vehicle_id,
       arg_max_null(snapshot_ts, version) AS snapshot_ts, arg_max_null(position_update_ts, version) AS position_update_ts,
       arg_max_null(vehicle_latitude, version) AS vehicle_latitude, arg_max_null(vehicle_longitude, version) AS vehicle_longitude,
       make_timestamp(min(version) * 1000000) AS __START_AT,
       make_timestamp(arg_max_null(next_version, version) * 1000000) AS __END_AT
FROM r GROUP BY data_id, trip_id, vehicle_id, run
