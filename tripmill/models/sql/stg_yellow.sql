SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, payment_type
FROM yellow_tripdata
WHERE vendorid IS NOT NULL
