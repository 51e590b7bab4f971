SELECT count(*) AS trip_count
FROM ${green_parquet_without_nan}
WHERE date_trunc('month', lpep_pickup_datetime) = '2025-11-01' AND trip_distance <= 1
