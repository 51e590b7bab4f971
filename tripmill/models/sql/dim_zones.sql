SELECT locationid AS location_id, borough, zone_name AS zone, service_zone FROM taxi_zones
