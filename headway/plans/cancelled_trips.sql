-- Trips reported CANCELED, with first and last version and the number of versions.
WITH files AS (SELECT DISTINCT ON (path) * FROM trip_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (SELECT data_id, version, unnest(entity).tripUpdate.trip AS trip FROM valid)
SELECT data_id, trip.tripId AS trip_id, trip.routeId AS route_id,
       min(version) AS first_version, max(version) AS last_version, count(DISTINCT version) AS snapshots
FROM t WHERE trip.scheduleRelationship = 'CANCELED'
GROUP BY 1, 2, 3
