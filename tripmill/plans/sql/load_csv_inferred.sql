WITH cells AS (
    SELECT source_file, column_name, inferred_type, line_id, cells[column_position] AS cell,
           if(inferred_type IN ('integer', 'float'), TRY_CAST(cell AS DOUBLE) + 0, NULL) AS number,
           if(inferred_type = 'timestamp', TRY_CAST(cell AS TIMESTAMP), NULL) AS moment
    FROM ${scan_csv_inferred} LEFT JOIN ${csv_data_lines} USING (source_file)
)
SELECT source_file, column_name,
       CASE inferred_type
           WHEN 'integer' THEN 'bigint' WHEN 'float' THEN 'double' WHEN 'timestamp' THEN 'timestamp_ntz' ELSE 'string'
       END AS stored_type,
       count(line_id) AS row_count,
       count(line_id) - count(cell) AS null_count,
       CASE inferred_type
           WHEN 'integer' THEN count(DISTINCT TRY_CAST(cell AS BIGINT))
           WHEN 'float' THEN count(DISTINCT number)
           ELSE count(DISTINCT cell)
       END AS distinct_count,
       min(number) AS min_number, max(number) AS max_number, min(moment) AS min_time, max(moment) AS max_time
FROM cells
GROUP BY source_file, column_name, inferred_type
