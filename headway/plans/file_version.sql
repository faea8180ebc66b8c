-- Version of every distinct snapshot path: the integer before the first dot of the file name.
WITH files AS (
  SELECT DISTINCT path, file_name FROM (
    SELECT path, file_name FROM vehicle_snapshots
    UNION ALL SELECT path, file_name FROM alert_snapshots
    UNION ALL SELECT path, file_name FROM trip_snapshots)
)
SELECT path,
  CASE WHEN regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
       THEN TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) END AS version
FROM files
