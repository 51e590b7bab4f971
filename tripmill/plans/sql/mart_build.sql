WITH sizes(model, layer, row_count, total_amount) AS (
    SELECT 'stg_green', 'staging', count(*), sum(total_amount) FROM ${stg_green}
    UNION ALL SELECT 'stg_yellow', 'staging', count(*), sum(total_amount) FROM ${stg_yellow}
    UNION ALL SELECT 'stg_fhv', 'staging', count(*), NULL FROM ${stg_fhv}
    UNION ALL SELECT 'trips_unioned', 'intermediate', count(*), sum(total_amount) FROM ${trips_unioned}
    UNION ALL SELECT 'trips_deduped', 'intermediate', count(*), sum(total_amount) FROM ${trips_deduped}
    UNION ALL SELECT 'dim_zones', 'marts', count(*), NULL FROM ${dim_zones}
    UNION ALL SELECT 'fct_trips', 'marts', count(*), sum(total_amount) FROM ${fct_trips}
    UNION ALL SELECT 'monthly_zone_revenue', 'marts', count(*), sum(revenue_monthly_total_amount)
              FROM ${monthly_zone_revenue}
)
SELECT model, layer, if(layer = 'marts', 'table', 'view') AS materialized, row_count, total_amount,
       count(passed) AS checks_run, count(*) FILTER (NOT passed) AS checks_failed
FROM sizes LEFT JOIN ${mart_checks} USING (model)
GROUP BY ALL
