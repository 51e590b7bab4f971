SELECT * FROM (
    SELECT unnest(['passenger_count', 'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount'])
               AS column_name,
           unnest([passenger_count, trip_distance, fare_amount, tip_amount, tolls_amount, total_amount]) AS bad_value,
           taxi_type, extracted_at, vendor_id, pickup_datetime, pu_location_id
    FROM trip_extracts
)
WHERE bad_value < 0
