-- Predicted trips of an agency, route and hour, and how many of them a vehicle reports.
WITH trip_files AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM (SELECT DISTINCT ON (path) * FROM trip_bursts)
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
vehicle_files AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM (SELECT DISTINCT ON (path) * FROM vehicle_bursts)
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
trips AS (
  SELECT agency_id, version // 3600 AS h, unnest(entity).tripUpdate.trip AS trip FROM trip_files JOIN feed_catalog USING (data_id)
),
vehicles AS (
  SELECT agency_id, version // 3600 AS h, unnest(entity).vehicle.trip.tripId AS trip_id FROM vehicle_files JOIN feed_catalog USING (data_id)
),
watched AS (SELECT DISTINCT agency_id, version // 3600 AS h FROM vehicle_files JOIN feed_catalog USING (data_id)),
predicted AS (
  SELECT DISTINCT agency_id, h, trip.routeId AS route_id, trip.tripId AS trip_id FROM trips WHERE trip.tripId IS NOT NULL
),
standing AS (
  SELECT * FROM predicted p SEMI JOIN watched USING (agency_id, h)
  WHERE NOT EXISTS (FROM trips c WHERE c.agency_id = p.agency_id AND c.h = p.h AND c.trip.tripId = p.trip_id
                    AND c.trip.scheduleRelationship = 'CANCELED')
),
marked AS (
  SELECT s.*, EXISTS (FROM vehicles v WHERE v.agency_id = s.agency_id AND v.h = s.h AND v.trip_id = s.trip_id) AS served FROM standing s
)
SELECT agency_id, route_id, to_timestamp(h * 3600) AS hour, count(*) AS predicted,
  count(*) FILTER (served) AS tracked, count(*) FILTER (NOT served) AS ghosts
FROM marked GROUP BY ALL
