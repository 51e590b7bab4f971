SELECT taxi_type, file_month, pickup_month, date_diff('month', pickup_month, file_month) AS months_late,
       count(*) AS row_count, count(DISTINCT pickup_datetime::DATE) AS pickup_days
FROM (
    SELECT *, (regexp_extract(source_file, '[0-9]{4}-[0-9]{2}') || '-01')::DATE AS file_month,
           date_trunc('month', pickup_datetime)::DATE AS pickup_month
    FROM ${raw_trips_of_all_services}
)
GROUP BY ALL
