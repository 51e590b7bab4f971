SELECT ifnull(pickup_zone, 'Unknown Zone') AS pickup_zone,
       date_trunc('month', pickup_datetime)::DATE AS revenue_month,
       service_type,
       sum(fare_amount) AS revenue_monthly_fare,
       sum(COLUMNS('^(extra|mta_tax|tip_amount|tolls_amount|ehail_fee|improvement_surcharge|total_amount)$'))
           AS "revenue_monthly_\1",
       count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count,
       avg(trip_distance) AS avg_monthly_trip_distance
FROM ${fct_trips}
GROUP BY ALL
