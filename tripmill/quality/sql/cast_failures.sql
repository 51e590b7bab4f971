SELECT column_name, raw_value,
       TRY_CAST(regexp_extract(raw_value, '^ *([+-]?[0-9]+)([.]0+)? *$', 1) AS BIGINT) AS lenient_value,
       lenient_value IS NULL AS strict_fails, count(*) AS row_count
FROM (UNPIVOT green_tripdata ON ratecodeid, trip_type INTO NAME column_name VALUE raw_value)
GROUP BY column_name, raw_value
