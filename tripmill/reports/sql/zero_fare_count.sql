SELECT count(*) FILTER (fare_amount = 0) AS zero_fare_count FROM yellow_parquet_trips
