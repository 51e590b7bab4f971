SELECT * FROM (
    SELECT unnest([if(vendor_id IS NULL, 'vendor_id', NULL),
                   if(pickup_datetime IS NULL, 'pickup_datetime', NULL),
                   if(dropoff_datetime IS NULL, 'dropoff_datetime', NULL),
                   if(passenger_count IS NULL, 'passenger_count', NULL)]) AS column_name,
           taxi_type, extracted_at, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, pu_location_id
    FROM trip_extracts
)
WHERE column_name IS NOT NULL
