SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, pickup_location_id, zone_name AS pickup_zone,
       count(*) FILTER (taxi_type = 'yellow') AS yellow_trips, count(*) FILTER (taxi_type = 'green') AS green_trips,
       count(*) FILTER (taxi_type = 'fhv') AS fhv_trips, fhv_trips / count(*) AS fhv_share
FROM ${raw_trips_of_all_services} LEFT JOIN taxi_zones ON locationid = pickup_location_id
WHERE is_staged
GROUP BY 1, 2, 3
