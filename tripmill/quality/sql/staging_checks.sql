WITH staged AS ${staging_trips}, report AS ${daily_report},
results(model, check_name, column_name, failures) AS (
    SELECT 'staging_trips', 'row_count_positive', '*', (count(*) = 0)::BIGINT FROM staged
    UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_id', count(*)
              FROM payment_lookup WHERE payment_type_id IS NULL
    UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name', count(*)
              FROM payment_lookup WHERE payment_type_name IS NULL
    UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id', count(payment_type_id)
              FROM (SELECT payment_type_id FROM payment_lookup GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'staging_trips', 'not_null', 'vendor_id', count(*)
              FROM staged WHERE vendor_id IS NULL
    UNION ALL SELECT 'staging_trips', 'not_null', 'pickup_datetime', count(*)
              FROM staged WHERE pickup_datetime IS NULL
    UNION ALL SELECT 'staging_trips', 'not_null', 'dropoff_datetime', count(*)
              FROM staged WHERE dropoff_datetime IS NULL
    UNION ALL SELECT 'staging_trips', 'not_null', 'passenger_count', count(*)
              FROM staged WHERE passenger_count IS NULL
    UNION ALL SELECT 'staging_trips', 'not_null', 'payment_type_name', count(*)
              FROM staged WHERE payment_type_name IS NULL
    UNION ALL SELECT 'staging_trips', 'non_negative', 'passenger_count', count(*)
              FROM staged WHERE passenger_count < 0
    UNION ALL SELECT 'staging_trips', 'non_negative', 'trip_distance', count(*)
              FROM staged WHERE trip_distance < 0
    UNION ALL SELECT 'staging_trips', 'non_negative', 'fare_amount', count(*)
              FROM staged WHERE fare_amount < 0
    UNION ALL SELECT 'staging_trips', 'non_negative', 'tip_amount', count(*)
              FROM staged WHERE tip_amount < 0
    UNION ALL SELECT 'staging_trips', 'non_negative', 'tolls_amount', count(*)
              FROM staged WHERE tolls_amount < 0
    UNION ALL SELECT 'staging_trips', 'non_negative', 'total_amount', count(*)
              FROM staged WHERE total_amount < 0
    UNION ALL SELECT 'daily_report', 'non_negative', 'trip_count', count(*)
              FROM report WHERE trip_count < 0
    UNION ALL SELECT 'daily_report', 'non_negative', 'avg_fare', count(*)
              FROM report WHERE avg_fare < 0
)
SELECT *, failures = 0 AS passed FROM results
