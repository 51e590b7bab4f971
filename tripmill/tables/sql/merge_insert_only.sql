SELECT *
FROM yellow_tripdata
QUALIFY source_file < 'yellow_tripdata_2020'
     OR min(source_file) OVER (
            PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid
        ) > 'yellow_tripdata_2020'
