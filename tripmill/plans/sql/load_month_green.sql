SELECT unique_row_id,
       source_file AS filename,
       cells[1] AS vendorid,
       cells[2]::TIMESTAMP AS lpep_pickup_datetime,
       cells[3]::TIMESTAMP AS lpep_dropoff_datetime,
       cells[4] AS store_and_fwd_flag,
       cells[5] AS ratecodeid,
       cells[6] AS pulocationid,
       cells[7] AS dolocationid,
       cells[8]::BIGINT AS passenger_count,
       cells[9]::DECIMAL(38, 9) AS trip_distance,
       cells[10]::DECIMAL(38, 9) AS fare_amount,
       cells[11]::DECIMAL(38, 9) AS extra,
       cells[12]::DECIMAL(38, 9) AS mta_tax,
       cells[13]::DECIMAL(38, 9) AS tip_amount,
       cells[14]::DECIMAL(38, 9) AS tolls_amount,
       cells[15]::DECIMAL(38, 9) AS ehail_fee,
       cells[16]::DECIMAL(38, 9) AS improvement_surcharge,
       cells[17]::DECIMAL(38, 9) AS total_amount,
       cells[18]::BIGINT AS payment_type,
       cells[19] AS trip_type,
       cells[20]::DECIMAL(38, 9) AS congestion_surcharge
FROM ${loaded_csv_lines}
WHERE taxi_type = 'green'
