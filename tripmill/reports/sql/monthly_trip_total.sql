SELECT sum(total_monthly_trips)::BIGINT AS total_trips
FROM ${monthly_zone_revenue}
WHERE service_type = 'Green' AND revenue_month = '2019-10-01'
