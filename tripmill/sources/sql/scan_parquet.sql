-- Landing and reading back change nothing.
SELECT * FROM yellow_parquet_trips
