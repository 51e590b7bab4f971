WITH lines AS (SELECT source_file, count(*) AS lines FROM ${csv_data_lines} GROUP BY ALL),
inserted AS (
    SELECT source_file, count(*) AS inserted, count(DISTINCT left(cells[2], 10)) AS days
    FROM ${loaded_csv_lines}
    GROUP BY ALL
)
SELECT source_file AS filename, taxi_type, file_month,
       if(source_file IN (SELECT source_file FROM ${csv_reject_report}), 'failed', 'loaded') AS status,
       ifnull(lines, 0) AS lines_read, ifnull(inserted, 0) AS rows_inserted,
       lines_read - rows_inserted AS rows_skipped, ifnull(days, 0) AS pickup_days
FROM trip_csv_files LEFT JOIN lines USING (source_file) LEFT JOIN inserted USING (source_file)
