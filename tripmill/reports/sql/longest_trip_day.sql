SELECT lpep_pickup_datetime::DATE AS pickup_date, trip_distance
FROM ${green_parquet_without_nan}
WHERE trip_distance < 100
ORDER BY trip_distance DESC, lpep_pickup_datetime NULLS LAST
LIMIT 1
