WITH RECURSIVE records AS (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, count(*) AS copies,
           dense_rank() OVER (ORDER BY service_type, vendor_id, pickup_datetime, pickup_location_id) AS start_id,
           dense_rank() OVER (ORDER BY service_type, vendor_id, dropoff_datetime, dropoff_location_id) AS end_id
    FROM ${raw_taxi_trips}
    WHERE COLUMNS(['vendor_id', 'pickup_datetime', 'dropoff_datetime', 'pickup_location_id', 'dropoff_location_id'])
          IS NOT NULL
    GROUP BY service_type, vendor_id, pickup_datetime, pickup_location_id, dropoff_datetime, dropoff_location_id
),
hubs AS (SELECT start_id, min(start_id) OVER (PARTITION BY end_id) AS hub FROM records QUALIFY hub < start_id),
links(a, b) AS (SELECT start_id, hub FROM hubs UNION SELECT hub, start_id FROM hubs),
reached(origin, start_id) AS (
    SELECT a, b FROM links WHERE a < b
    UNION
    SELECT origin, b FROM reached JOIN links ON a = start_id WHERE origin < b
)
SELECT service_type, vendor_id, min(pickup_datetime) AS first_pickup,
       arg_min(pickup_location_id, start_id) AS pickup_location_id, max(dropoff_datetime) AS last_dropoff,
       count(*) AS record_count, sum(copies)::BIGINT AS row_count, count(DISTINCT start_id) AS start_count
FROM records LEFT JOIN (SELECT start_id, min(origin) AS origin FROM reached GROUP BY ALL) USING (start_id)
GROUP BY service_type, vendor_id, ifnull(origin, start_id)
HAVING count(*) > 1
