SELECT service_type, date_trunc('month', ifnull(kept.pickup_datetime, rebuilt.pickup_datetime))::DATE AS pickup_month,
       count(*) FILTER (kept.whole_row = rebuilt.whole_row) AS current_trips,
       count(*) FILTER (kept.whole_row <> rebuilt.whole_row) AS stale_trips,
       count(*) FILTER (kept.whole_row IS NULL) AS missing_trips,
       count(*) FILTER (rebuilt.whole_row IS NULL) AS surplus_trips
FROM (SELECT *, fact::VARCHAR AS whole_row FROM ${fct_trips_incremental} fact) kept
FULL JOIN (SELECT *, fact::VARCHAR AS whole_row FROM ${fct_trips} fact) rebuilt USING (trip_id, service_type)
GROUP BY ALL
