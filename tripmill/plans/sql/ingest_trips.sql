SELECT * EXCLUDE (file_month), TIMESTAMP '2019-07-01' AS extracted_at FROM ${harmonized_csv_rows}
