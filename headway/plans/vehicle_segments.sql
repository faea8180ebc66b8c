-- Great-circle distance and speed between consecutive positions of each vehicle.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
e AS (SELECT data_id, unnest(entity) AS e FROM valid),
p AS (
  SELECT data_id, e.vehicle.vehicle.id AS vehicle_id, CAST(trim(e.vehicle.timestamp) AS BIGINT) AS epoch,
         max({'lat': e.vehicle.position.latitude, 'lon': e.vehicle.position.longitude}) AS p
  FROM e
  WHERE e.vehicle.vehicle.id IS NOT NULL AND e.vehicle.position.latitude IS NOT NULL
    AND e.vehicle.position.longitude IS NOT NULL AND regexp_full_match(trim(e.vehicle.timestamp), '[+-]?[0-9]+')
  GROUP BY 1, 2, 3
),
pairs AS (
  SELECT data_id, vehicle_id, epoch AS from_epoch, p AS a,
         lead(epoch) OVER w AS to_epoch, lead(p) OVER w AS b
  FROM p WINDOW w AS (PARTITION BY data_id, vehicle_id ORDER BY epoch)
),
m AS (
  SELECT data_id, vehicle_id, from_epoch, to_epoch,
    2 * 6371008.8 * asin(sqrt(least(1.0,
      pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS meters
  FROM pairs WHERE to_epoch IS NOT NULL
)
SELECT data_id, vehicle_id, from_epoch, to_epoch, meters, meters / (to_epoch - from_epoch) AS speed_mps FROM m
