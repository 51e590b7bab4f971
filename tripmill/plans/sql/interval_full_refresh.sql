SELECT pickup_datetime::DATE AS trip_date, taxi_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM (
    SELECT DISTINCT * EXCLUDE (cbd_congestion_fee, file_month)
    FROM ${harmonized_csv_rows}
    WHERE COLUMNS(['passenger_count', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount']) >= 0
      AND file_month = '2019-01-01' AND date_trunc('month', pickup_datetime) = '2019-01-01'
)
GROUP BY ALL
