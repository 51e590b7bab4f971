WITH pickups AS (
    SELECT source_file, line_id, try_strptime(cells[2], '%Y-%m-%d %H:%M:%S') AS parsed,
           if(strftime(parsed, '%Y-%m-%d %H:%M:%S') = cells[2] AND cells[2] >= '0001', parsed, NULL) AS pickup
    FROM ${csv_data_lines}
)
SELECT taxi_type, file_month, source_file || '.gz' AS filename, count(line_id) AS row_count,
       count(*) FILTER (pickup >= '2019-01-15' AND pickup < '2019-04-10') AS rows_in_interval,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM trip_csv_files LEFT JOIN pickups USING (source_file)
WHERE file_month BETWEEN '2019-01-01' AND '2019-04-01'
GROUP BY ALL
