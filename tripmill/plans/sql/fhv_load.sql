SELECT source_file, count(*) AS raw_rows, count(dispatching_base_num) AS staged_rows,
       count(DISTINCT dispatching_base_num) AS distinct_bases,
       min(pickup_datetime) FILTER (dispatching_base_num IS NOT NULL) AS first_pickup,
       max(pickup_datetime) FILTER (dispatching_base_num IS NOT NULL) AS last_pickup
FROM fhv_tripdata
GROUP BY ALL
