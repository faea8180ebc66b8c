-- Observations and distinct vehicles per 0.01-degree cell of valid distinct vehicle snapshots.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
e AS (SELECT data_id, unnest(entity) AS e FROM valid)
SELECT data_id,
       CAST(floor(e.vehicle.position.latitude * 100) AS INTEGER) AS cell_lat,
       CAST(floor(e.vehicle.position.longitude * 100) AS INTEGER) AS cell_lon,
       count(*) AS observations, count(DISTINCT e.vehicle.vehicle.id) AS vehicles
FROM e
WHERE e.vehicle.position.latitude IS NOT NULL AND e.vehicle.position.longitude IS NOT NULL
GROUP BY 1, 2, 3
