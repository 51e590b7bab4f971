WITH described AS (
    SELECT 'fct_trips' AS candidate, column_name, column_type FROM (DESCRIBE SELECT * FROM ${fct_trips})
    UNION ALL SELECT 'trips_unioned', column_name, column_type FROM (DESCRIBE SELECT * FROM ${trips_unioned})
    UNION ALL SELECT 'trip_extracts', column_name, column_type FROM (DESCRIBE trip_extracts)
),
actual AS (
    SELECT candidate, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                            ELSE lower(column_type) END AS actual_type
    FROM described
),
declared AS (
    SELECT unnest(['fct_trips', 'trips_unioned', 'trip_extracts']) AS candidate, column_name,
           actual_type AS expected_type
    FROM actual WHERE actual.candidate = 'fct_trips'
)
SELECT candidate, column_name, expected_type, actual_type,
       CASE WHEN actual_type IS NULL THEN 'missing' WHEN expected_type IS NULL THEN 'unexpected'
            WHEN actual_type <> expected_type THEN 'wrong_type' ELSE 'ok' END AS status,
       bool_and(status = 'ok') OVER (PARTITION BY candidate) AS accepted
FROM declared FULL JOIN actual USING (candidate, column_name)
