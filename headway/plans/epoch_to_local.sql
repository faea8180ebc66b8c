-- Every distinct epoch string of vehicle snapshots as America/Edmonton wall-clock time.
WITH epochs AS (
  SELECT header.timestamp AS epoch FROM vehicle_snapshots
  UNION SELECT unnest(entity).vehicle.timestamp AS epoch FROM vehicle_snapshots
)
SELECT epoch,
  CASE WHEN regexp_full_match(trim(epoch), '[+-]?[0-9]+')
       THEN timezone('America/Edmonton', to_timestamp(CAST(trim(epoch) AS BIGINT))) END AS local
FROM epochs WHERE epoch IS NOT NULL
