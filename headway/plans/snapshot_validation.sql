-- Verdict of every distinct listed path, and whether a higher version of its directory landed earlier.
WITH files AS (
  SELECT path, file_name, modified_at, header, entity IS NOT NULL AS has_entity, len(entity) AS n FROM vehicle_snapshots
  UNION ALL SELECT path, file_name, modified_at, header, entity IS NOT NULL, len(entity) FROM alert_snapshots
  UNION ALL SELECT path, file_name, modified_at, header, entity IS NOT NULL, len(entity) FROM trip_snapshots
),
d AS (SELECT DISTINCT ON (path) * FROM files),
v AS (
  SELECT path, string_split(path, '/')[-2] AS data_id, modified_at, header, n,
    CASE WHEN regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) END AS version
  FROM d
)
SELECT a.path, a.version,
  CASE WHEN a.version IS NULL THEN 'bad_name'
       WHEN a.header IS NULL THEN 'corrupt'
       WHEN NOT coalesce(regexp_full_match(trim(a.header.timestamp), '[+-]?[0-9]+'), false) THEN 'no_timestamp'
       WHEN coalesce(a.n, 0) = 0 THEN 'empty'
       ELSE 'valid' END AS verdict,
  a.version IS NOT NULL AND EXISTS (
    SELECT 1 FROM v b WHERE b.data_id = a.data_id AND b.version > a.version AND b.modified_at < a.modified_at
  ) AS late
FROM v a
