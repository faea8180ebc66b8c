-- Keys (trip_id, vehicle_id) seen more than once in one valid distinct vehicle snapshot file.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT path, string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, header.timestamp AS hts, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
e AS (SELECT path, data_id, version, hts, unnest(entity) AS e FROM valid),
f AS (
  SELECT path, data_id, version, e.vehicle.trip.tripId AS trip_id, e.vehicle.vehicle.id AS vehicle_id,
         {'entity_id': e.id, 'trip_id': e.vehicle.trip.tripId, 'vehicle_id': e.vehicle.vehicle.id,
          'hts': hts, 'pts': e.vehicle.timestamp,
          'lat': e.vehicle.position.latitude, 'lon': e.vehicle.position.longitude} AS row
  FROM e
)
SELECT data_id, version, trip_id, vehicle_id, count(*) AS copies, count(DISTINCT row) = 1 AS identical
FROM f GROUP BY path, data_id, version, trip_id, vehicle_id HAVING count(*) > 1
