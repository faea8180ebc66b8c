-- Consecutive position reports of a vehicle more than 300 seconds apart.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
e AS (SELECT data_id, unnest(entity) AS e FROM valid),
p AS (
  SELECT DISTINCT data_id, e.vehicle.vehicle.id AS vehicle_id, CAST(trim(e.vehicle.timestamp) AS BIGINT) AS epoch
  FROM e
  WHERE e.vehicle.vehicle.id IS NOT NULL AND e.vehicle.position.latitude IS NOT NULL
    AND e.vehicle.position.longitude IS NOT NULL AND regexp_full_match(trim(e.vehicle.timestamp), '[+-]?[0-9]+')
),
pairs AS (
  SELECT data_id, vehicle_id, epoch AS from_epoch,
         lead(epoch) OVER (PARTITION BY data_id, vehicle_id ORDER BY epoch) AS to_epoch
  FROM p
)
SELECT data_id, vehicle_id, from_epoch, to_epoch, to_epoch - from_epoch AS gap_s
FROM pairs WHERE to_epoch - from_epoch > 300
