-- Per trip and stop: observed arrivals, how many consecutive pairs differ, and the largest move.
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
a AS (
  SELECT data_id, trip_id, s.stopSequence AS stop_sequence, version, i, j,
         TRY_CAST(trim(s.arrival.time) AS BIGINT) AS arrival
  FROM s WHERE regexp_full_match(trim(s.arrival.time), '[+-]?[0-9]+')
),
d AS (
  SELECT *, arrival - lag(arrival) OVER (PARTITION BY data_id, trip_id, stop_sequence ORDER BY version, i, j) AS shift
  FROM a
)
SELECT data_id, trip_id, stop_sequence, count(*) AS observations,
       count(*) FILTER (WHERE shift <> 0) AS revisions, coalesce(max(abs(shift)), 0) AS max_shift
FROM d GROUP BY 1, 2, 3
