SELECT zone_name AS pickup_zone, sum(total_amount) AS total_amount_sum
FROM ${green_parquet_without_nan} JOIN taxi_zones ON locationid = pulocationid
WHERE lpep_pickup_datetime::DATE = '2025-11-18'
GROUP BY zone_name
ORDER BY round(total_amount_sum, 2) DESC NULLS LAST, zone_name NULLS LAST
LIMIT 1
