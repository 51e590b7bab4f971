SELECT service_type, vendor_id, pickup_datetime, pickup_location_id,
       count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM ${raw_taxi_trips}
WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL AND pickup_location_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
