SELECT taxi_type, if(month IS NULL, 'year', 'month') AS grain, pickup_year, ifnull(month, 0) AS pickup_month,
       count(*) AS trip_count
FROM (SELECT taxi_type, year(pickup_datetime) AS pickup_year, month(pickup_datetime) AS month FROM ${raw_taxi_trips})
WHERE pickup_year IS NOT NULL
GROUP BY taxi_type, pickup_year, ROLLUP (month)
