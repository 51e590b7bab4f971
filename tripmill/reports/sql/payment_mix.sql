SELECT service_type, pickup_month, payment_type_description, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY service_type, pickup_month) AS trip_share,
       sum(fare_amount) AS fare_total, sum(tip_amount) AS tip_total,
       if(fare_total > 0, tip_total::DOUBLE / fare_total::DOUBLE, NULL) AS tip_rate
FROM (SELECT *, date_trunc('month', pickup_datetime)::DATE AS pickup_month FROM ${trips_deduped})
GROUP BY service_type, pickup_month, payment_type_description
