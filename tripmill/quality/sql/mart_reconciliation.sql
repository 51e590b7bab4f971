WITH raw AS (
    SELECT service_type, pickup_month, count(*) AS raw_rows, count(*) - count(vendor_id) AS no_vendor_rows,
           ifnull(sum(total_amount), 0) AS raw_amount,
           ifnull(sum(total_amount) FILTER (vendor_id IS NULL), 0) AS no_vendor_amount
    FROM ${raw_taxi_trips}
    GROUP BY ALL
),
fact AS (
    SELECT service_type AS service, date_trunc('month', pickup_datetime)::DATE AS month,
           count(*) AS trips, sum(total_amount) AS amount
    FROM ${fct_trips}
    GROUP BY ALL
)
SELECT service_type, pickup_month,
       raw_rows, no_vendor_rows, raw_rows - no_vendor_rows - ifnull(trips, 0) AS duplicate_rows,
       ifnull(trips, 0) AS fact_rows,
       raw_amount, no_vendor_amount, raw_amount - no_vendor_amount - ifnull(amount, 0) AS duplicate_amount,
       ifnull(amount, 0) AS fact_amount
FROM raw LEFT JOIN fact ON service = service_type AND month IS NOT DISTINCT FROM pickup_month
