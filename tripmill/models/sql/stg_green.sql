SELECT vendorid AS vendor_id,
       TRY_CAST(regexp_extract(ratecodeid, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS BIGINT) AS rate_code_id,
       pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, passenger_count, trip_distance,
       TRY_CAST(regexp_extract(trip_type, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS BIGINT) AS trip_type,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge,
       total_amount, payment_type
FROM green_tripdata
WHERE vendorid IS NOT NULL
