SELECT *
FROM ${well_formed_csv_lines} ANTI JOIN ${csv_reject_report} USING (source_file)
QUALIFY file_month = min(file_month) OVER (PARTITION BY taxi_type, unique_row_id)
