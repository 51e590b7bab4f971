SELECT * EXCLUDE (extracted_at), max(extracted_at) AS extracted_at FROM ${valid_extract_copies} GROUP BY ALL
