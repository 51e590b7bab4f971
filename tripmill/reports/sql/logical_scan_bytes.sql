WITH daily AS (
    SELECT tpep_dropoff_datetime::DATE AS dropoff_date,
           8 * count(COLUMNS(* EXCLUDE (source_file, store_and_fwd_flag))),
           ifnull(sum(strlen(store_and_fwd_flag)), 0)::BIGINT AS store_and_fwd_flag
    FROM yellow_parquet_trips
    GROUP BY 1
)
SELECT column_name, dropoff_date, logical_bytes,
       if(dropoff_date BETWEEN '2024-03-01' AND '2024-03-15', logical_bytes, 0) AS bytes_after_pruning
FROM (UNPIVOT daily ON COLUMNS(* EXCLUDE (dropoff_date)) INTO NAME column_name VALUE logical_bytes)
