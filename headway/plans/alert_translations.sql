-- One row per header or description translation of valid distinct alert snapshots.
WITH files AS (SELECT DISTINCT ON (path) * FROM alert_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
a AS (SELECT data_id, version, unnest(entity) AS e FROM valid),
parts AS (
  SELECT data_id, version, e.id AS alert_id, 'header' AS part, unnest(e.alert.headerText.translation) AS t FROM a
  UNION ALL
  SELECT data_id, version, e.id AS alert_id, 'description' AS part, unnest(e.alert.descriptionText.translation) AS t FROM a
)
SELECT data_id, version, alert_id, part, t.language AS language, t.text AS text,
       CAST(length(t.text) AS INTEGER) AS chars
FROM parts
