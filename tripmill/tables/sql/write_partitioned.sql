SELECT *, tpep_dropoff_datetime::DATE AS dropoff_date FROM yellow_parquet_trips
