SELECT zone_name AS dropoff_zone, tip_amount
FROM green_parquet_trips JOIN taxi_zones ON locationid = dolocationid
WHERE date_trunc('month', lpep_pickup_datetime) = '2025-11-01' AND NOT isnan(tip_amount)
  AND pulocationid IN (SELECT locationid FROM taxi_zones WHERE zone_name = 'Larkmoor North')
ORDER BY tip_amount DESC, zone_name NULLS LAST
LIMIT 1
