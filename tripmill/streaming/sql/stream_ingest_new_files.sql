SELECT taxi_type, source_file AS filename, cells[2]::TIMESTAMP::DATE AS pickup_date, count(*) AS row_count,
       count(DISTINCT unique_row_id) AS distinct_ids,
       sum(cells[17]::DECIMAL(38, 9)) AS total_amount
FROM ${loaded_csv_lines}
GROUP BY ALL
