SELECT unnest(['external', 'materialized', 'optimized']) AS table_kind, *
FROM (
    SELECT date_trunc('month', tpep_dropoff_datetime)::DATE AS dropoff_month, count(*) AS row_count,
           count(DISTINCT pulocationid) AS distinct_pu_locations, count(*) FILTER (fare_amount = 0) AS zero_fare_count
    FROM yellow_parquet_trips
    GROUP BY ALL
)
