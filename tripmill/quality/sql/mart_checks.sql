WITH trips AS ${trips_deduped}, fact AS ${fct_trips}, zones AS ${dim_zones},
results(model, check_name, column_name, failures) AS (
    SELECT 'dim_zones', 'not_null', 'location_id', count(*) - count(location_id) FROM zones
    UNION ALL SELECT 'dim_zones', 'unique', 'location_id', count(location_id)
              FROM (SELECT location_id FROM zones GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'payment_type_lookup', 'not_null', 'payment_type', count(*) - count(payment_type)
              FROM payment_type_lookup
    UNION ALL SELECT 'payment_type_lookup', 'unique', 'payment_type', count(payment_type)
              FROM (SELECT payment_type FROM payment_type_lookup GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'trips_deduped', 'not_null', 'trip_id', count(*) - count(trip_id) FROM trips
    UNION ALL SELECT 'trips_deduped', 'not_null', 'vendor_id', count(*) - count(vendor_id) FROM trips
    UNION ALL SELECT 'trips_deduped', 'not_null', 'service_type', count(*) - count(service_type) FROM trips
    UNION ALL SELECT 'trips_deduped', 'not_null', 'pickup_datetime', count(*) - count(pickup_datetime) FROM trips
    UNION ALL SELECT 'trips_deduped', 'not_null', 'total_amount', count(*) - count(total_amount) FROM trips
    UNION ALL SELECT 'trips_deduped', 'unique', 'trip_id', count(trip_id)
              FROM (SELECT trip_id FROM trips GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'trips_deduped', 'accepted_values', 'service_type', count(*)
              FROM trips WHERE service_type NOT IN ('Green', 'Yellow')
    UNION ALL SELECT 'fct_trips', 'not_null', 'trip_id', count(*) - count(trip_id) FROM fact
    UNION ALL SELECT 'fct_trips', 'not_null', 'vendor_id', count(*) - count(vendor_id) FROM fact
    UNION ALL SELECT 'fct_trips', 'not_null', 'service_type', count(*) - count(service_type) FROM fact
    UNION ALL SELECT 'fct_trips', 'not_null', 'pickup_datetime', count(*) - count(pickup_datetime) FROM fact
    UNION ALL SELECT 'fct_trips', 'not_null', 'total_amount', count(*) - count(total_amount) FROM fact
    UNION ALL SELECT 'fct_trips', 'unique', 'trip_id', count(trip_id)
              FROM (SELECT trip_id FROM fact GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'fct_trips', 'accepted_values', 'service_type', count(*)
              FROM fact WHERE service_type NOT IN ('Green', 'Yellow')
    UNION ALL SELECT 'fct_trips', 'accepted_values', 'payment_type', count(*)
              FROM fact WHERE payment_type NOT BETWEEN 1 AND 5
    UNION ALL SELECT 'fct_trips', 'relationships', 'pickup_location_id', count(pickup_location_id)
              FROM fact ANTI JOIN zones ON location_id = pickup_location_id
    UNION ALL SELECT 'fct_trips', 'relationships', 'dropoff_location_id', count(dropoff_location_id)
              FROM fact ANTI JOIN zones ON location_id = dropoff_location_id
)
SELECT *, failures = 0 AS passed FROM results
