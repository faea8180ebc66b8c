-- Predicted stop visits whose stop or route is named by an alert of the same agency active at the version.
WITH tfiles AS (SELECT DISTINCT ON (path) * FROM trip_snapshots),
tvalid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM tfiles
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
te AS (SELECT data_id, version, unnest(entity) AS e FROM tvalid),
ts AS (SELECT data_id, version, e.tripUpdate.trip AS trip, unnest(e.tripUpdate.stopTimeUpdate) AS s FROM te),
visits AS (
  SELECT data_id, version, trip.tripId AS trip_id, trip.routeId AS route_id,
         s.stopSequence AS stop_sequence, s.stopId AS stop_id
  FROM ts
),
afiles AS (SELECT DISTINCT ON (path) * FROM alert_snapshots),
avalid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM afiles
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
ae AS (SELECT data_id, version, unnest(entity) AS e FROM avalid),
informed AS (SELECT data_id AS alert_data_id, e.id AS alert_id, unnest(e.alert.informedEntity) AS ie FROM ae),
p AS (SELECT data_id, version, e.id AS alert_id, unnest(e.alert.activePeriod) AS p FROM ae),
pt AS (
  SELECT data_id, version, alert_id,
    CASE WHEN regexp_full_match(trim(p.start), '[+-]?[0-9]+')
         THEN make_timestamp(CAST(trim(p.start) AS BIGINT) * 1000000) END AS start_at,
    CASE WHEN regexp_full_match(trim(p."end"), '[+-]?[0-9]+')
         THEN make_timestamp(CAST(trim(p."end") AS BIGINT) * 1000000) END AS end_at
  FROM p
),
periods AS (
  SELECT data_id, alert_id, start_at, arg_max_null(end_at, version) AS end_at
  FROM pt GROUP BY data_id, alert_id, start_at
)
SELECT DISTINCT v.data_id, v.version, v.trip_id, v.stop_sequence, i.alert_id
FROM visits v
JOIN feed_catalog tc ON tc.data_id = v.data_id AND tc.feed_name = 'trip_updates'
JOIN feed_catalog ac ON ac.agency_id = tc.agency_id AND ac.feed_name = 'service_alerts'
JOIN informed i ON i.alert_data_id = ac.data_id AND (i.ie.stopId = v.stop_id OR i.ie.routeId = v.route_id)
JOIN periods pr ON pr.data_id = i.alert_data_id AND pr.alert_id = i.alert_id
WHERE (pr.start_at IS NULL OR pr.start_at <= make_timestamp(v.version * 1000000))
  AND (pr.end_at IS NULL OR make_timestamp(v.version * 1000000) < pr.end_at)
