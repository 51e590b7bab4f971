WITH expected AS (
    SELECT taxi_type, make_date(2019, unnest(range(1, 13)), 1) AS file_month
    FROM (VALUES ('yellow'), ('green')) services(taxi_type)
),
sizes AS (
    SELECT source_file, count(line_id) AS line_count,
           (strlen(header_line) + 1 + ifnull(sum(strlen(line_text) + 1), 0))::BIGINT AS size_bytes
    FROM trip_csv_files LEFT JOIN trip_csv_lines USING (source_file)
    GROUP BY source_file, header_line
)
SELECT taxi_type, file_month, filename, source_file IS NOT NULL AS present, line_count, size_bytes
FROM (SELECT *, taxi_type || strftime(file_month, '_tripdata_%Y-%m.csv') AS filename FROM expected)
LEFT JOIN sizes ON source_file = filename
