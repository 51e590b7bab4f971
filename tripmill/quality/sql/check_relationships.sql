SELECT taxi_type || '_tripdata' AS table_name, column_name, location_id,
       count(*) AS row_count, min(source_file) AS first_file
FROM (
    SELECT *, unnest(['pulocationid', 'dolocationid']) AS column_name,
           unnest([pickup_location_id, dropoff_location_id]) AS location_id
    FROM ${raw_trips_of_all_services}
)
ANTI JOIN taxi_zones ON locationid = location_id
WHERE location_id IS NOT NULL
GROUP BY ALL
