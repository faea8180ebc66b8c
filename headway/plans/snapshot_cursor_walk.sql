-- Each feed's versions in numeric order, one step each, with the file read and its entity count.
WITH files AS (SELECT DISTINCT ON (path) * FROM vehicle_snapshots),
v AS (
  SELECT string_split(path, '/')[-2] AS data_id, path,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version,
         CAST(len(entity) AS INTEGER) AS entity_count
  FROM files WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
),
per_version AS (
  SELECT data_id, version, min(path) AS path, arg_min_null(entity_count, path) AS entity_count
  FROM v GROUP BY 1, 2
)
SELECT data_id, row_number() OVER (PARTITION BY data_id ORDER BY version) AS step, version, path, entity_count
FROM per_version
