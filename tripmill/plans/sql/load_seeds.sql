SELECT 'payment_lookup' AS seed, payment_type_id AS code, payment_type_name AS label FROM payment_lookup
UNION ALL BY NAME
SELECT 'payment_type_lookup' AS seed, payment_type AS code, description AS label FROM payment_type_lookup
UNION ALL BY NAME
SELECT 'taxi_zones' AS seed, locationid AS code, zone_name AS label, borough, service_zone FROM taxi_zones
