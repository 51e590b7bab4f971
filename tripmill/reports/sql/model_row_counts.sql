SELECT 'monthly_zone_revenue' AS model, count(*) AS row_count FROM ${monthly_zone_revenue}
UNION ALL SELECT 'fct_trips', count(*) FROM ${fct_trips}
UNION ALL SELECT 'stg_fhv', count(*) FROM ${stg_fhv}
UNION ALL SELECT 'fhv_tripdata', count(*) FROM fhv_tripdata
UNION ALL SELECT 'green_tripdata', count(*) FROM green_tripdata
UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_tripdata
UNION ALL SELECT 'yellow_parquet_trips', count(*) FROM yellow_parquet_trips
