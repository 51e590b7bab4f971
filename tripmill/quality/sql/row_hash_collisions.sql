SELECT taxi_type,
       md5(concat(vendor_id, strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'),
                  strftime(dropoff_datetime, '%Y-%m-%d %H:%M:%S'), pickup_location_id, dropoff_location_id))
           AS unique_row_id,
       count(DISTINCT (vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id))
           AS distinct_keys,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM ${raw_taxi_trips}
GROUP BY ALL
HAVING distinct_keys > 1
