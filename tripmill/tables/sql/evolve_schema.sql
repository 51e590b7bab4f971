SELECT * FROM yellow_tripdata
UNION ALL BY NAME
SELECT * REPLACE (
    if(passenger_count = trunc(passenger_count), TRY_CAST(passenger_count AS BIGINT), NULL) AS passenger_count,
    if(ratecodeid = trunc(ratecodeid), TRY_CAST(ratecodeid AS BIGINT), NULL) AS ratecodeid,
    TRY_CAST(trip_distance::VARCHAR AS DECIMAL(38, 9)) AS trip_distance,
    TRY_CAST(fare_amount::VARCHAR AS DECIMAL(38, 9)) AS fare_amount,
    TRY_CAST(extra::VARCHAR AS DECIMAL(38, 9)) AS extra,
    TRY_CAST(mta_tax::VARCHAR AS DECIMAL(38, 9)) AS mta_tax,
    TRY_CAST(tip_amount::VARCHAR AS DECIMAL(38, 9)) AS tip_amount,
    TRY_CAST(tolls_amount::VARCHAR AS DECIMAL(38, 9)) AS tolls_amount,
    TRY_CAST(improvement_surcharge::VARCHAR AS DECIMAL(38, 9)) AS improvement_surcharge,
    TRY_CAST(total_amount::VARCHAR AS DECIMAL(38, 9)) AS total_amount,
    TRY_CAST(congestion_surcharge::VARCHAR AS DECIMAL(38, 9)) AS congestion_surcharge
)
FROM yellow_parquet_trips
