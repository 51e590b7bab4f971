SELECT * RENAME (vendorid AS vendor_id, pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id),
       lower(service_type) AS taxi_type,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       (regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') || '-01')::DATE AS file_month
FROM (
    SELECT * EXCLUDE (ratecodeid), 'Green' AS service_type,
           lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT * EXCLUDE (ratecodeid), 'Yellow' AS service_type,
           tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime
    FROM yellow_tripdata
)
