SELECT * REPLACE (
    if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
    if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
    if(isnan(extra), NULL, extra) AS extra,
    if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
    if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
    if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
    if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
    if(isnan(total_amount), NULL, total_amount) AS total_amount,
    if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
    if(isnan(airport_fee), NULL, airport_fee) AS airport_fee,
    if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee) AS cbd_congestion_fee
)
FROM trip_extracts
