WITH trips AS (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, min(file_month) AS file_month
    FROM ${raw_taxi_trips}
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT *, max(pickup_datetime) OVER (
        ORDER BY file_month RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS high_water_mark
    FROM trips
)
SELECT file_month, service_type, high_water_mark, count(*) AS new_trips,
       count(*) FILTER (ifnull(pickup_datetime > high_water_mark, true)) AS admitted_trips,
       new_trips - admitted_trips AS lost_trips
FROM marked
GROUP BY file_month, service_type, high_water_mark
