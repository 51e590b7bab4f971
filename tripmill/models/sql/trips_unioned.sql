SELECT *, 'Green' AS service_type FROM ${stg_green}
UNION ALL BY NAME
SELECT *, 1::BIGINT AS trip_type, 0::DECIMAL(38, 9) AS ehail_fee, 'Yellow' AS service_type FROM ${stg_yellow}
