SELECT taxi_type, extracted_at, count(*) * if(extracted_at < '2025-02-01', 1, 2) AS row_count,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM trip_extracts
GROUP BY taxi_type, extracted_at
