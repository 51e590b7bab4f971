SELECT unnest(['external', 'materialized']) AS table_kind, count(DISTINCT pulocationid) AS distinct_pu_locations
FROM yellow_parquet_trips
