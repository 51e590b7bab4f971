SELECT pickup_zone, sum(revenue_monthly_total_amount) AS total_revenue
FROM ${monthly_zone_revenue}
WHERE service_type = 'Green' AND year(revenue_month) = 2020
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, pickup_zone
LIMIT 1
