WITH totals AS (
    SELECT pickup_zone, revenue_month, service_type, revenue_monthly_total_amount AS revenue,
           total_monthly_trips AS trip_count
    FROM ${monthly_zone_revenue}
    WHERE revenue_month IS NOT NULL
)
SELECT later.pickup_zone, later.revenue_month, later.service_type, later.revenue, earlier.revenue AS prior_revenue,
       later.trip_count, earlier.trip_count AS prior_trip_count,
       if(earlier.revenue > 0, later.revenue::DOUBLE / earlier.revenue::DOUBLE, NULL) AS revenue_ratio
FROM totals later
LEFT JOIN totals earlier ON earlier.pickup_zone = later.pickup_zone AND earlier.service_type = later.service_type
                        AND earlier.revenue_month + INTERVAL 1 YEAR = later.revenue_month
