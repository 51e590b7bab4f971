SELECT pickup_datetime::DATE AS trip_date, taxi_type, count(*) AS trip_count, avg(fare_amount) AS avg_fare
FROM ${staging_trips}
GROUP BY ALL
