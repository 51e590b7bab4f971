WITH records AS (
    SELECT DISTINCT taxi_type, vendor_id, pickup_datetime, pu_location_id, extracted_at,
           [(airport_fee + 0)::TEXT, (congestion_surcharge + 0)::TEXT, do_location_id::TEXT, dropoff_datetime::TEXT,
            (extra + 0)::TEXT, (fare_amount + 0)::TEXT, (improvement_surcharge + 0)::TEXT, (mta_tax + 0)::TEXT,
            passenger_count::TEXT, payment_type::TEXT, ratecode_id::TEXT, '=' || store_and_fwd_flag,
            (tip_amount + 0)::TEXT, (tolls_amount + 0)::TEXT, (total_amount + 0)::TEXT, (trip_distance + 0)::TEXT,
            trip_type::TEXT].list_transform(lambda cell: ifnull(cell, '')) AS record
    FROM ${extracts_without_nan}
),
extractions AS (SELECT * EXCLUDE (record), list(record) AS newer FROM records GROUP BY ALL),
compared AS (
    SELECT *, lag(extracted_at) OVER trip AS previous_extracted_at, lag(newer) OVER trip AS older
    FROM extractions
    WINDOW trip AS (PARTITION BY taxi_type, vendor_id, pickup_datetime, pu_location_id ORDER BY extracted_at)
)
SELECT * EXCLUDE (newer, older),
       len(list_filter(newer, lambda record: NOT list_contains(older, record))) AS records_added,
       len(list_filter(older, lambda record: NOT list_contains(newer, record))) AS records_removed,
       ifnull(list_aggregate(list_filter(
           ['airport_fee', 'congestion_surcharge', 'do_location_id', 'dropoff_datetime', 'extra', 'fare_amount',
            'improvement_surcharge', 'mta_tax', 'passenger_count', 'payment_type', 'ratecode_id',
            'store_and_fwd_flag', 'tip_amount', 'tolls_amount', 'total_amount', 'trip_distance', 'trip_type'],
           lambda name, position: list_sort(list_distinct([record[position] FOR record IN newer]))
                               <> list_sort(list_distinct([record[position] FOR record IN older]))
       ), 'string_agg', ','), '') AS changed_columns
FROM compared
WHERE list_sort(newer) <> list_sort(older)
