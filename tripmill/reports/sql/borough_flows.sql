SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_borough, dropoff_borough,
       count(*) AS trip_count, sum(total_amount) AS revenue, avg(trip_duration_minutes) AS avg_duration_minutes
FROM ${fct_trips}
GROUP BY ALL
