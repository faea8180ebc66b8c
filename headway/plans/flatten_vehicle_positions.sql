-- One row per vehicle entity of every snapshot row; epochs as America/Edmonton wall clock.
WITH e AS (
  SELECT header.timestamp AS header_ts, unnest(entity) AS e FROM vehicle_snapshots
)
SELECT
  e.id AS entity_id,
  e.vehicle.trip.tripId AS trip_id,
  e.vehicle.vehicle.id AS vehicle_id,
  CASE WHEN regexp_full_match(trim(header_ts), '[+-]?[0-9]+')
       THEN timezone('America/Edmonton', to_timestamp(CAST(trim(header_ts) AS BIGINT))) END AS snapshot_ts,
  CASE WHEN regexp_full_match(trim(e.vehicle.timestamp), '[+-]?[0-9]+')
       THEN timezone('America/Edmonton', to_timestamp(CAST(trim(e.vehicle.timestamp) AS BIGINT))) END AS position_update_ts,
  e.vehicle.position.latitude AS vehicle_latitude,
  e.vehicle.position.longitude AS vehicle_longitude
FROM e
