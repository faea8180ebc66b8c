-- One row per stop time update of valid distinct trip snapshots.
WITH files AS (SELECT DISTINCT ON (path) * FROM trip_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (SELECT data_id, version, unnest(entity) AS e FROM valid),
s AS (SELECT data_id, version, e.tripUpdate.trip AS trip, unnest(e.tripUpdate.stopTimeUpdate) AS s FROM t)
SELECT data_id, version, trip.tripId AS trip_id, trip.routeId AS route_id,
  trip.scheduleRelationship AS trip_relationship, s.stopSequence AS stop_sequence, s.stopId AS stop_id,
  s.scheduleRelationship AS stop_relationship,
  CASE WHEN regexp_full_match(trim(s.arrival.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.arrival.time) AS BIGINT) END AS arrival_time,
  CASE WHEN regexp_full_match(trim(s.departure.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.departure.time) AS BIGINT) END AS departure_time
FROM s
