WITH records AS (SELECT * REPLACE (ifnull(payment_type, 0) AS payment_type) FROM ${trips_unioned}),
survivors AS (
    SELECT DISTINCT ON (pickup_datetime, vendor_id, pickup_location_id, service_type) *
    FROM records
    ORDER BY dropoff_datetime NULLS LAST, total_amount DESC NULLS LAST, dropoff_location_id NULLS LAST,
             ehail_fee NULLS LAST, extra NULLS LAST, fare_amount NULLS LAST, improvement_surcharge NULLS LAST,
             mta_tax NULLS LAST, passenger_count NULLS LAST, payment_type NULLS LAST, rate_code_id NULLS LAST,
             store_and_fwd_flag NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
             trip_distance NULLS LAST, trip_type NULLS LAST
)
SELECT md5(concat_ws('|', ifnull(pickup_datetime::VARCHAR, '<null>'), vendor_id,
                     ifnull(pickup_location_id::VARCHAR, '<null>'), service_type)) AS trip_id,
       vendor_id, service_type, survivors.* EXCLUDE (vendor_id, service_type),
       ifnull(description, 'Unknown') AS payment_type_description
FROM survivors LEFT JOIN payment_type_lookup USING (payment_type)
