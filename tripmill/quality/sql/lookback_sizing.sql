WITH trips AS (
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, min(file_month) AS arrival
    FROM ${raw_taxi_trips}
    WHERE vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT service_type, lookback_days, count(*) AS trip_count, count(*) FILTER (pickup_datetime < arrival) AS late_trips,
       count(*) FILTER (pickup_datetime < arrival AND pickup_datetime >= arrival - to_days(lookback_days))
           AS recovered_trips,
       recovered_trips / nullif(late_trips, 0) AS recovered_share
FROM (SELECT *, unnest([1, 7, 31, 92, 366]::BIGINT[]) AS lookback_days FROM trips)
GROUP BY service_type, lookback_days
