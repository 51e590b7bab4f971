SELECT dispatching_base_num, pickup_datetime, dropoff_datetime, pulocationid AS pickup_location_id,
       dolocationid AS dropoff_location_id, sr_flag, affiliated_base_number
FROM fhv_tripdata
WHERE dispatching_base_num IS NOT NULL
