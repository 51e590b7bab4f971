SELECT * EXCLUDE (extracted_at), max(extracted_at) AS extracted_at
FROM ${valid_extract_copies} copies
WHERE (copies.extracted_at < '2025-02-01' OR (pickup_datetime >= '2024-11-01' AND pickup_datetime < '2025-01-01'))
  AND NOT (pickup_datetime >= '2024-10-10' AND pickup_datetime < '2024-10-13')
GROUP BY ALL
