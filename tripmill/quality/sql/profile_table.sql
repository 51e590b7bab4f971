WITH filled AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM ${green_parquet_without_nan})
    ON COLUMNS(*) INTO NAME column_name VALUE non_null_count
)
SELECT column_name, (cid + 1)::BIGINT AS column_position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(type) END AS data_type,
       non_null_count, (SELECT count(*) FROM green_parquet_trips) - non_null_count AS null_count
FROM pragma_table_info('green_parquet_trips') JOIN filled ON column_name = name
