WITH ingested AS (SELECT * FROM ${harmonized_csv_rows} WHERE file_month BETWEEN '2019-01-01' AND '2019-06-01')
SELECT pickup_datetime::DATE AS trip_date, taxi_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM (
    SELECT DISTINCT * EXCLUDE (cbd_congestion_fee, file_month)
    FROM ingested
    WHERE COLUMNS(['passenger_count', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount']) >= 0
      AND date_trunc('month', pickup_datetime) IN (SELECT file_month FROM ingested)
      AND (file_month <= pickup_datetime OR date_trunc('month', pickup_datetime) = '2019-01-01')
)
GROUP BY ALL
