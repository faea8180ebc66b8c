-- Predicted arrivals against the first report from within 50 m of the stop, per route and minutes ahead.
WITH v AS (
  SELECT string_split(path, '/')[-2] AS data_id, unnest(entity).vehicle AS v FROM vehicle_bursts
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+') AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (
  SELECT string_split(path, '/')[-2] AS data_id, TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, unnest(entity).tripUpdate AS u
  FROM trip_bursts
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+') AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
s AS (SELECT data_id, version, u.trip AS trip, unnest(u.stopTimeUpdate) AS s FROM t),
calls AS (
  SELECT agency_id, trip.tripId AS trip_id, CAST(timezone('America/Edmonton', to_timestamp(version)) AS DATE) AS day, trip.routeId AS route_id,
         version, s.stopId AS stop_id, s.stopSequence AS seq,
         CASE WHEN regexp_full_match(trim(s.arrival.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.arrival.time) AS BIGINT) END AS arrives
  FROM s JOIN feed_catalog USING (data_id) WHERE trip.tripId IS NOT NULL AND s.stopId IS NOT NULL
),
once AS (
  SELECT agency_id, trip_id, day, stop_id FROM calls GROUP BY ALL
  HAVING count(DISTINCT seq) + CAST(bool_or(seq IS NULL) AS INT) = 1
),
seen AS (
  SELECT agency_id, v.trip.tripId AS trip_id, TRY_CAST(trim(v.timestamp) AS BIGINT) AS ts,
         CAST(timezone('America/Edmonton', to_timestamp(TRY_CAST(trim(v.timestamp) AS BIGINT))) AS DATE) AS day,
         v.position.latitude AS lat, v.position.longitude AS lon
  FROM v JOIN feed_catalog USING (data_id)
  WHERE v.trip.tripId IS NOT NULL AND v.position.latitude IS NOT NULL AND v.position.longitude IS NOT NULL
    AND regexp_full_match(trim(v.timestamp), '[+-]?[0-9]+')
),
observed AS (
  SELECT agency_id, trip_id, day, stop_id, min(ts) AS observed
  FROM seen r JOIN once USING (agency_id, trip_id, day) JOIN stops a USING (agency_id, stop_id)
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(a.latitude) - radians(r.lat)) / 2), 2)
    + cos(radians(r.lat)) * cos(radians(a.latitude)) * pow(sin((radians(a.longitude) - radians(r.lon)) / 2), 2)))) <= 50
  GROUP BY ALL
),
arrivals AS (
  SELECT o.* FROM observed o JOIN (SELECT agency_id, trip_id, day, min(ts) AS first_at FROM seen GROUP BY ALL) USING (agency_id, trip_id, day)
  WHERE first_at < observed
),
p AS (SELECT DISTINCT agency_id, trip_id, day, route_id, version, stop_id, arrives FROM calls WHERE arrives IS NOT NULL)
SELECT agency_id, route_id, (observed - version) // 60 AS minutes_ahead, count(*) AS predictions,
       avg(arrives - observed) AS mean_error_s, avg(abs(arrives - observed)) AS mean_abs_error_s
FROM p JOIN arrivals USING (agency_id, trip_id, day, stop_id) WHERE version < observed GROUP BY ALL
