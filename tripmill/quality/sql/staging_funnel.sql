WITH judged AS (
    SELECT taxi_type, extracted_at,
           ifnull(pickup_datetime >= '2024-10-01' AND pickup_datetime < '2025-04-01', false) AS inside,
           ifnull(passenger_count >= 0 AND fare_amount >= 0 AND tip_amount >= 0 AND tolls_amount >= 0
                  AND total_amount >= 0, false) AS valid
    FROM ${extracts_without_nan}
),
staged AS (SELECT taxi_type, extracted_at, count(*) AS records FROM ${staging_trips} GROUP BY ALL)
SELECT taxi_type, extracted_at, count(*) AS ingested_rows, count(*) FILTER (NOT inside) AS outside_rows,
       count(*) FILTER (inside AND NOT valid) AS invalid_rows,
       count(*) FILTER (inside AND valid) - ifnull(records, 0) AS superseded_rows, ifnull(records, 0) AS staged_rows
FROM judged LEFT JOIN staged USING (taxi_type, extracted_at)
GROUP BY taxi_type, extracted_at, records
