-- Per feed: valid versions over all three snapshot tables, first, last and largest gap.
WITH files AS (
  SELECT path, file_name, header.timestamp AS hts, entity IS NOT NULL AS has_entity FROM vehicle_snapshots
  UNION ALL SELECT path, file_name, header.timestamp, entity IS NOT NULL FROM alert_snapshots
  UNION ALL SELECT path, file_name, header.timestamp, entity IS NOT NULL FROM trip_snapshots
),
v AS (
  SELECT DISTINCT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+') AND hts IS NOT NULL AND has_entity
),
g AS (SELECT data_id, version, lead(version) OVER (PARTITION BY data_id ORDER BY version) - version AS gap FROM v)
SELECT data_id, count(*) AS versions, min(version) AS first_version, max(version) AS last_version,
       max(gap) AS max_gap_s
FROM g GROUP BY 1
