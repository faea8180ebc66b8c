-- Per feed and local snapshot hour: position age statistics over valid distinct vehicle snapshots.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id, header.timestamp AS hts, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
e AS (SELECT data_id, hts, unnest(entity).vehicle.timestamp AS vts FROM valid),
a AS (
  SELECT data_id, CAST(trim(hts) AS BIGINT) AS h, CAST(trim(vts) AS BIGINT) AS v FROM e
  WHERE regexp_full_match(trim(hts), '[+-]?[0-9]+') AND regexp_full_match(trim(vts), '[+-]?[0-9]+')
)
SELECT data_id, CAST(hour(timezone('America/Edmonton', to_timestamp(h))) AS INTEGER) AS hour,
       count(*) AS rows, avg(h - v) AS mean_age, max(h - v) AS max_age,
       count(*) FILTER (WHERE h - v > 120) AS stale
FROM a GROUP BY 1, 2
