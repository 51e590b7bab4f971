SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, ratecode_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, payment_type_name, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, trip_type, taxi_type, extracted_at
FROM ${extracts_without_nan} LEFT JOIN payment_lookup ON payment_type_id = payment_type
WHERE pickup_datetime >= '2024-10-01' AND pickup_datetime < '2025-04-01'
  AND COLUMNS(['passenger_count', 'fare_amount', 'tip_amount', 'tolls_amount', 'total_amount']) >= 0
