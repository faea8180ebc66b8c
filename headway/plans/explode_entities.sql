-- One row per entity of every trip snapshot row, with its 0-based position.
SELECT path, CAST(i - 1 AS INTEGER) AS pos, entity[i].id AS entity_id
FROM trip_snapshots, range(1, coalesce(len(entity), 0) + 1) AS r(i)
