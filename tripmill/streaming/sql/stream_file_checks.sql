SELECT source_file, count(*) AS row_count,
       count(*) - count(vendorid) AS null_vendor,
       count(*) - count(tpep_pickup_datetime) AS null_pickup,
       count(*) - count(total_amount) AS null_total,
       count(*) FILTER (total_amount < 0) AS negative_total,
       count(*) FILTER (payment_type NOT BETWEEN 1 AND 5) AS bad_payment,
       count(*) FILTER (pulocationid IS DISTINCT FROM origin.locationid
                        OR dolocationid IS DISTINCT FROM destination.locationid) AS unknown_zone,
       null_vendor + null_pickup + null_total + negative_total + bad_payment + unknown_zone = 0 AS passed
FROM yellow_tripdata
LEFT JOIN taxi_zones origin ON origin.locationid = pulocationid
LEFT JOIN taxi_zones destination ON destination.locationid = dolocationid
GROUP BY source_file
