WITH trips AS ${raw_taxi_trips}
SELECT service_type, column_name, bad_value, count(*) AS row_count, min(source_file) AS first_file
FROM (
    SELECT *, 'payment_type' AS column_name, payment_type::VARCHAR AS bad_value
    FROM trips WHERE payment_type NOT BETWEEN 1 AND 5
    UNION ALL
    SELECT *, 'store_and_fwd_flag', store_and_fwd_flag FROM trips WHERE store_and_fwd_flag NOT IN ('Y', 'N')
)
GROUP BY ALL
