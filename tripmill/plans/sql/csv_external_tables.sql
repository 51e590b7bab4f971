WITH figures AS (
    SELECT source_file, count(*) AS row_count,
           min(cells[2]::TIMESTAMP) AS first_pickup, max(cells[2]::TIMESTAMP) AS last_pickup,
           sum(cells[17]::DECIMAL(38, 9)) AS total_amount
    FROM ${well_formed_csv_lines}
    GROUP BY ALL
),
readings AS (
    SELECT *, read_number = 2 OR source_file NOT IN (SELECT source_file FROM ${csv_reject_report}) AS sound
    FROM (SELECT *, unnest([1, 2])::BIGINT AS read_number FROM trip_csv_files) LEFT JOIN figures USING (source_file)
)
SELECT read_number, taxi_type || '_tripdata_' || strftime(file_month, '%Y_%m') || '_ext' AS table_name,
       if(sound, 'ok', 'failed') AS status, if(sound, ifnull(row_count, 0), NULL) AS row_count,
       if(sound, first_pickup, NULL) AS first_pickup, if(sound, last_pickup, NULL) AS last_pickup,
       if(sound, total_amount, NULL) AS total_amount
FROM readings
