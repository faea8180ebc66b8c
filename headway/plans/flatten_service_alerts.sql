-- One row per alert entity and informed entity of valid distinct alert snapshots.
WITH files AS (SELECT DISTINCT ON (path) * FROM alert_snapshots),
valid AS (
  SELECT string_split(path, '/')[-2] AS data_id,
         TRY_CAST(trim(split_part(file_name, '.', 1)) AS BIGINT) AS version, entity
  FROM files
  WHERE regexp_full_match(trim(split_part(file_name, '.', 1)), '[+-]?[0-9]+')
    AND header.timestamp IS NOT NULL AND entity IS NOT NULL
),
a AS (SELECT data_id, version, unnest(entity) AS e FROM valid),
h AS (
  SELECT data_id, version, e,
         list_filter(e.alert.headerText.translation, lambda t: t.language = 'en')[1].text AS header_en,
         CASE WHEN coalesce(len(e.alert.informedEntity), 0) = 0 THEN [NULL]
              ELSE e.alert.informedEntity END AS ies
  FROM a
)
SELECT data_id, version, e.id AS alert_id, ie.agencyId AS agency_id, ie.routeId AS route_id,
       ie.stopId AS stop_id, header_en
FROM (SELECT data_id, version, e, header_en, unnest(ies) AS ie FROM h)
