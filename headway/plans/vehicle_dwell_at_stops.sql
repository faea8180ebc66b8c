-- Seconds between consecutive reports of a vehicle from within 50 m of one announced stop, per stop and UTC hour.
WITH v AS (
  SELECT string_split(path, '/')[-2] AS data_id, unnest(entity).vehicle AS v FROM vehicle_bursts
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+') AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (
  SELECT string_split(path, '/')[-2] AS data_id, unnest(entity).tripUpdate AS u FROM trip_bursts
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+') AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
s AS (SELECT data_id, u.trip.tripId AS trip_id, unnest(u.stopTimeUpdate).stopId AS stop_id FROM t),
announced AS (
  SELECT DISTINCT agency_id, trip_id, stop_key, stop_id, latitude AS lat, longitude AS lon
  FROM s JOIN feed_catalog USING (data_id) JOIN stops USING (agency_id, stop_id)
  WHERE trip_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
reports AS (
  SELECT agency_id, v.vehicle.id AS vehicle_id, TRY_CAST(trim(v.timestamp) AS BIGINT) AS ts,
         v.trip.tripId AS trip_id, v.position.latitude AS lat, v.position.longitude AS lon
  FROM v JOIN feed_catalog USING (data_id)
  WHERE v.vehicle.id IS NOT NULL AND v.position.latitude IS NOT NULL AND v.position.longitude IS NOT NULL
    AND regexp_full_match(trim(v.timestamp), '[+-]?[0-9]+') AND TRY_CAST(trim(v.timestamp) AS BIGINT) IS NOT NULL
),
one AS (
  SELECT * FROM reports QUALIFY row_number() OVER (
    PARTITION BY agency_id, vehicle_id, ts ORDER BY trip_id DESC NULLS LAST, lat DESC, lon DESC) = 1
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY agency_id, vehicle_id ORDER BY ts) AS n FROM one),
there AS (
  SELECT r.agency_id, r.vehicle_id, r.ts, r.n, a.stop_key, a.stop_id
  FROM numbered r JOIN announced a USING (agency_id, trip_id)
  WHERE 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(a.lat) - radians(r.lat)) / 2), 2)
    + cos(radians(r.lat)) * cos(radians(a.lat)) * pow(sin((radians(a.lon) - radians(r.lon)) / 2), 2)))) <= 50
)
SELECT a.stop_key, a.agency_id, a.stop_id, make_timestamp((a.ts // 3600) * 3600000000) AS hour,
       count(DISTINCT a.vehicle_id) AS vehicles, CAST(sum(b.ts - a.ts) AS BIGINT) AS dwell_s
FROM there a JOIN there b ON a.agency_id = b.agency_id AND a.vehicle_id = b.vehicle_id AND a.stop_key = b.stop_key AND b.n = a.n + 1
WHERE b.ts - a.ts <= 300 GROUP BY ALL
