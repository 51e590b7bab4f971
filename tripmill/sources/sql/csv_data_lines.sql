SELECT line_id, source_file, taxi_type, file_month,
       list_transform(string_split(line_text, ','), lambda cell: nullif(cell, '')) AS cells
FROM trip_csv_lines JOIN trip_csv_files USING (source_file)
WHERE trim(line_text, ' ') <> ''
