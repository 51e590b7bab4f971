WITH first_run AS ${fct_trips_of_files_up_to_2019},
bound AS (SELECT max(pickup_datetime) AS cutoff FROM first_run)
SELECT * FROM first_run
WHERE (FROM bound) IS NOT NULL AND (pickup_datetime IS NULL OR pickup_datetime <= (FROM bound))
UNION ALL
SELECT * FROM ${fct_trips} WHERE (FROM bound) IS NULL OR pickup_datetime > (FROM bound)
