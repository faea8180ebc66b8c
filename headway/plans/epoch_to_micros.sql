-- Header epochs of alert snapshots as unshifted instants and microseconds.
WITH files AS (SELECT DISTINCT ON (path) path, header FROM alert_snapshots WHERE header IS NOT NULL),
s AS (
  SELECT path, CASE WHEN regexp_full_match(trim(header.timestamp), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(header.timestamp) AS BIGINT) END AS secs
  FROM files
)
SELECT path, make_timestamp(secs * 1000000) AS ts, secs * 1000000 AS micros FROM s
