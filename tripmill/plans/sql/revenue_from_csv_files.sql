WITH green_tripdata AS (
    SELECT * REPLACE (vendorid::BIGINT AS vendorid, pulocationid::BIGINT AS pulocationid,
                      dolocationid::BIGINT AS dolocationid)
    FROM ${load_month_green}
    WHERE vendorid IS NOT NULL
),
yellow_tripdata AS (
    SELECT * REPLACE (vendorid::BIGINT AS vendorid, pulocationid::BIGINT AS pulocationid,
                      dolocationid::BIGINT AS dolocationid, ratecodeid::BIGINT AS ratecodeid)
    FROM ${load_month_yellow}
    WHERE vendorid IS NOT NULL
)
SELECT * FROM ${monthly_zone_revenue}
