WITH headers AS (
    SELECT source_file, regexp_replace(lower(header_line), '[tl]pep_', '', 'g') AS header,
           string_split(if(taxi_type = 'green' AND NOT contains(header, 'airport_fee'),
                           replace(header, 'ehail_fee', 'airport_fee'), header), ',') AS names
    FROM trip_csv_files
),
cells AS (
    SELECT line_id, taxi_type, file_month, len(cells) < len(names) AS is_short,
           unnest(names) AS name, unnest(cells[:len(names)]) AS cell
    FROM ${csv_data_lines} JOIN headers USING (source_file)
),
refused AS (
    SELECT file_month FROM trip_csv_files GROUP BY ALL HAVING count(*) < 2
    UNION
    SELECT file_month FROM cells
    WHERE is_short OR CASE
        WHEN cell IS NULL OR name IN ('store_and_fwd_flag', 'ehail_fee') THEN true
        WHEN name LIKE '%datetime' THEN
            strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell AND cell >= '0001'
        WHEN name LIKE '%id' OR name IN ('passenger_count', 'payment_type', 'trip_type') THEN
            regexp_full_match(cell, '-?([0-9]+([.]0*)?|[.]0+)') AND TRY_CAST(cell AS BIGINT) IS NOT NULL
        ELSE regexp_full_match(cell, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND isfinite(TRY_CAST(cell AS DOUBLE))
    END IS NOT TRUE
)
SELECT any_value(cell) FILTER (name = 'vendorid')::BIGINT AS vendor_id,
       any_value(cell) FILTER (name = 'pickup_datetime')::TIMESTAMP AS pickup_datetime,
       any_value(cell) FILTER (name = 'dropoff_datetime')::TIMESTAMP AS dropoff_datetime,
       any_value(cell) FILTER (name = 'passenger_count')::BIGINT AS passenger_count,
       any_value(cell) FILTER (name = 'trip_distance')::DOUBLE AS trip_distance,
       any_value(cell) FILTER (name = 'ratecodeid')::BIGINT AS ratecode_id,
       any_value(cell) FILTER (name = 'store_and_fwd_flag') AS store_and_fwd_flag,
       any_value(cell) FILTER (name = 'pulocationid')::BIGINT AS pu_location_id,
       any_value(cell) FILTER (name = 'dolocationid')::BIGINT AS do_location_id,
       any_value(cell) FILTER (name = 'payment_type')::BIGINT AS payment_type,
       any_value(cell) FILTER (name = 'fare_amount')::DOUBLE AS fare_amount,
       any_value(cell) FILTER (name = 'extra')::DOUBLE AS extra,
       any_value(cell) FILTER (name = 'mta_tax')::DOUBLE AS mta_tax,
       any_value(cell) FILTER (name = 'tip_amount')::DOUBLE AS tip_amount,
       any_value(cell) FILTER (name = 'tolls_amount')::DOUBLE AS tolls_amount,
       any_value(cell) FILTER (name = 'improvement_surcharge')::DOUBLE AS improvement_surcharge,
       any_value(cell) FILTER (name = 'total_amount')::DOUBLE AS total_amount,
       any_value(cell) FILTER (name = 'congestion_surcharge')::DOUBLE AS congestion_surcharge,
       any_value(cell) FILTER (name = 'airport_fee')::DOUBLE AS airport_fee,
       any_value(cell) FILTER (name = 'trip_type')::BIGINT AS trip_type,
       any_value(cell) FILTER (name = 'cbd_congestion_fee')::DOUBLE AS cbd_congestion_fee,
       taxi_type,
       file_month
FROM cells ANTI JOIN refused USING (file_month)
GROUP BY line_id, taxi_type, file_month
