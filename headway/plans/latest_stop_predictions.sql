-- Newest prediction per trip and stop; within a version the first in array order.
WITH files AS (SELECT DISTINCT ON (path) * FROM trip_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (SELECT data_id, version, i, entity[i] AS e FROM valid, range(1, len(entity) + 1) AS r(i)),
s AS (
  SELECT data_id, version, i, j, e.tripUpdate.trip.tripId AS trip_id, e.tripUpdate.stopTimeUpdate[j] AS s
  FROM t, range(1, coalesce(len(e.tripUpdate.stopTimeUpdate), 0) + 1) AS r2(j)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY data_id, trip_id, s.stopSequence ORDER BY version DESC, i, j) AS rn
  FROM s
)
SELECT data_id, trip_id, s.stopSequence AS stop_sequence, s.stopId AS stop_id,
  CASE WHEN regexp_full_match(trim(s.arrival.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.arrival.time) AS BIGINT) END AS arrival_time,
  CASE WHEN regexp_full_match(trim(s.departure.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.departure.time) AS BIGINT) END AS departure_time,
  version
FROM ranked WHERE rn = 1
