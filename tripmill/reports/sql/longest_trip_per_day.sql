SELECT DISTINCT ON (service_type, pickup_date)
       service_type, pickup_datetime::DATE AS pickup_date, pickup_datetime, trip_distance,
       origin.zone_name AS pickup_zone, destination.zone_name AS dropoff_zone
FROM ${raw_taxi_trips}
LEFT JOIN taxi_zones origin ON origin.locationid = pickup_location_id
LEFT JOIN taxi_zones destination ON destination.locationid = dropoff_location_id
WHERE pickup_datetime IS NOT NULL AND trip_distance < 100
ORDER BY trip_distance DESC, pickup_datetime, pickup_location_id NULLS LAST, dropoff_location_id NULLS LAST
