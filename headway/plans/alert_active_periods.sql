-- Distinct active periods per alert; when versions disagree on the end, the highest version wins.
WITH files AS (SELECT DISTINCT ON (path) * FROM alert_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
a AS (SELECT data_id, version, unnest(entity) AS e FROM valid),
p AS (SELECT data_id, version, e.id AS alert_id, unnest(e.alert.activePeriod) AS p FROM a),
t AS (
  SELECT data_id, version, alert_id,
    CASE WHEN regexp_full_match(trim(p.start), '[+-]?[0-9]+')
         THEN make_timestamp(CAST(trim(p.start) AS BIGINT) * 1000000) END AS start_at,
    CASE WHEN regexp_full_match(trim(p."end"), '[+-]?[0-9]+')
         THEN make_timestamp(CAST(trim(p."end") AS BIGINT) * 1000000) END AS end_at
  FROM p
)
SELECT data_id, alert_id, start_at, arg_max_null(end_at, version) AS end_at
FROM t GROUP BY data_id, alert_id, start_at
