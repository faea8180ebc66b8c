-- Runs of consecutive feed versions in which a vehicle served the same trip (null-safe).
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
versions AS (
  SELECT data_id, version, lag(version) OVER (PARTITION BY data_id ORDER BY version) AS prev_version
  FROM (SELECT DISTINCT data_id, version FROM valid)
),
rows AS (
  SELECT data_id, version, i, entity[i].vehicle.vehicle.id AS vehicle_id, entity[i].vehicle.trip.tripId AS trip_id
  FROM valid, range(1, len(entity) + 1) AS r(i)
),
o AS (
  SELECT r.*, v.prev_version,
         lag(r.version) OVER w AS last_version_seen
  FROM rows r JOIN versions v USING (data_id, version)
  WHERE r.vehicle_id IS NOT NULL
  WINDOW w AS (PARTITION BY r.data_id, r.vehicle_id, r.trip_id ORDER BY r.version, r.i)
),
runs AS (
  SELECT *, sum(CASE WHEN last_version_seen IS NULL
                       OR NOT coalesce(last_version_seen = version OR last_version_seen = prev_version, false)
                       THEN 1 ELSE 0 END)
            OVER (PARTITION BY data_id, vehicle_id, trip_id ORDER BY version, i ROWS UNBOUNDED PRECEDING) AS run
  FROM o
)
SELECT data_id, vehicle_id, trip_id, min(version) AS first_version,
       max(version) AS last_version, count(*) AS observations
FROM runs GROUP BY data_id, vehicle_id, trip_id, run
