SELECT DISTINCT unnest(['plain', 'partitioned']) AS table_kind, vendorid AS vendor_id
FROM yellow_parquet_trips
WHERE tpep_dropoff_datetime::DATE BETWEEN '2024-03-01' AND '2024-03-15'
