WITH all_green AS (FROM green_tripdata), all_yellow AS (FROM yellow_tripdata)
SELECT * FROM (
    WITH green_tripdata AS (FROM all_green WHERE source_file < 'green_tripdata_2020'),
         yellow_tripdata AS (FROM all_yellow WHERE source_file < 'yellow_tripdata_2020')
    SELECT * FROM ${fct_trips}
)
