SELECT taxi_type, vendor_id, pickup_datetime, pu_location_id, dropoff_datetime, tip_amount, total_amount, extracted_at,
       CASE WHEN extracted_at < '2025-02-01' THEN 'kept'
            WHEN min(extracted_at) OVER trip < '2025-02-01' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM ${extracts_without_nan}
WINDOW trip AS (PARTITION BY taxi_type, vendor_id, pickup_datetime, pu_location_id)
QUALIFY row_number() OVER (
    trip ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, tip_amount DESC NULLS LAST,
                  dropoff_datetime NULLS LAST
) = 1
