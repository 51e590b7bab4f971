WITH layouts(taxi_type, names) AS (
    VALUES ('yellow', ['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
                       'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
                       'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
                       'improvement_surcharge', 'total_amount', 'congestion_surcharge']),
           ('green', ['vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
                      'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance',
                      'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
                      'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type', 'congestion_surcharge'])
),
cells AS (
    SELECT line_id, source_file, len(cells) AS value_count, len(names) AS width,
           unnest(range(len(names))) AS position, unnest(names) AS name, unnest(cells[:len(names)]) AS cell
    FROM ${csv_data_lines} JOIN layouts USING (taxi_type)
),
judged AS (
    SELECT *, CASE
        WHEN value_count < width THEN 'too_few_values'
        WHEN cell IS NULL OR name LIKE '%id' OR name IN ('store_and_fwd_flag', 'trip_type') THEN NULL
        WHEN name LIKE '%datetime' THEN
            if(strftime(try_strptime(cell, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = cell AND cell >= '0001',
               NULL, 'bad_timestamp')
        WHEN name IN ('passenger_count', 'payment_type') THEN
            if(regexp_full_match(cell, '-?([0-9]+([.]0*)?|[.]0+)') AND TRY_CAST(cell AS BIGINT) IS NOT NULL,
               NULL, 'bad_integer')
        ELSE if(regexp_full_match(cell, '-?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                AND TRY_CAST(cell AS DECIMAL(38, 9)) IS NOT NULL, NULL, 'bad_number')
    END AS reason
    FROM cells
)
SELECT DISTINCT ON (line_id) line_id, source_file, value_count, reason,
       if(value_count < width, NULL, name) AS bad_column, if(value_count < width, NULL, cell) AS bad_value
FROM judged
WHERE reason IS NOT NULL
ORDER BY position
