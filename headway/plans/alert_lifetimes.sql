-- First and last version of each alert id, versions present, and whether it is in the latest version.
WITH files AS (SELECT DISTINCT ON (path) * FROM alert_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
latest AS (SELECT data_id, max(version) AS latest FROM valid GROUP BY 1),
seen AS (SELECT data_id, version, unnest(entity).id AS alert_id FROM valid),
spans AS (
  SELECT data_id, alert_id, min(version) AS first_version, max(version) AS last_version,
         count(DISTINCT version) AS versions
  FROM seen WHERE alert_id IS NOT NULL GROUP BY 1, 2
)
SELECT s.data_id, alert_id, first_version, last_version, versions, last_version = latest AS current
FROM spans s JOIN latest l ON s.data_id = l.data_id
