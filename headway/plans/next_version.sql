-- Per feed, the smallest version when there is no cursor.
WITH files AS (SELECT DISTINCT path, file_name FROM vehicle_snapshots)
SELECT string_split(path, '/')[-2] AS data_id,
  min(CASE WHEN regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
           THEN TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) END) AS next
FROM files GROUP BY 1
