-- Time between consecutive arrivals of a route at a stop, per local day.
WITH valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM (SELECT DISTINCT ON (path) * FROM trip_bursts)
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
t AS (SELECT data_id, version, unnest(entity).tripUpdate AS u FROM valid),
s AS (SELECT data_id, version, u.trip AS trip, unnest(u.stopTimeUpdate) AS s FROM t),
rows AS (
  SELECT data_id, version, trip.tripId AS trip_id, trip.routeId AS route_id, s.stopSequence AS stop_sequence, s.stopId AS stop_id,
    CASE WHEN regexp_full_match(trim(s.arrival.time), '[+-]?[0-9]+') THEN TRY_CAST(trim(s.arrival.time) AS BIGINT) END AS arrives
  FROM s WHERE trip.tripId IS NOT NULL AND s.stopSequence IS NOT NULL
),
newest AS (
  SELECT * FROM rows QUALIFY row_number() OVER (
    PARTITION BY data_id, trip_id, stop_sequence
    ORDER BY version DESC, arrives DESC NULLS LAST, stop_id DESC NULLS LAST, route_id DESC NULLS LAST) = 1
),
arrivals AS (
  SELECT *, CAST(timezone('America/Edmonton', to_timestamp(arrives)) AS DATE) AS day
  FROM newest WHERE arrives IS NOT NULL AND stop_id IS NOT NULL
),
gaps AS (SELECT *, arrives - lag(arrives) OVER (PARTITION BY data_id, route_id, stop_id, day ORDER BY arrives) AS h FROM arrivals)
SELECT data_id, route_id, stop_id, day, count(*) AS arrivals, avg(h) AS mean_headway_s, max(h) AS max_headway_s,
  CASE WHEN sum(h) > 0 THEN sum(h * h) / (2.0 * sum(h)) END AS mean_wait_s
FROM gaps GROUP BY ALL
