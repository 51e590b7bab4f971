SELECT service_type, revenue_month,
       row_number() OVER (period ORDER BY revenue_monthly_total_amount DESC, pickup_zone) AS zone_rank,
       pickup_zone, revenue_monthly_total_amount AS revenue, total_monthly_trips AS trip_count,
       revenue::DOUBLE / nullif(sum(revenue_monthly_total_amount) OVER period, 0)::DOUBLE AS revenue_share
FROM ${monthly_zone_revenue}
WHERE revenue_month IS NOT NULL AND revenue_monthly_total_amount IS NOT NULL
WINDOW period AS (PARTITION BY service_type, revenue_month)
QUALIFY zone_rank <= 5
