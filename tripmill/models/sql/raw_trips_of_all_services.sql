SELECT taxi_type, source_file, pickup_datetime, pickup_location_id, dropoff_location_id,
       vendor_id IS NOT NULL AS is_staged
FROM ${raw_taxi_trips}
UNION ALL
SELECT 'fhv', source_file, pickup_datetime, pulocationid, dolocationid, dispatching_base_num IS NOT NULL
FROM fhv_tripdata
