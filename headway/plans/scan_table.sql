-- Rows (repeats included) and entities per feed of the bronze vehicle table.
SELECT string_split(path, '/')[-2] AS data_id,
       count(*) AS rows,
       CAST(sum(coalesce(len(entity), 0)) AS BIGINT) AS entities
FROM vehicle_snapshots GROUP BY 1
