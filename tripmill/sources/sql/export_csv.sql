SELECT * EXCLUDE (source_file) REPLACE (nullif(store_and_fwd_flag, '') AS store_and_fwd_flag)
FROM ${green_parquet_without_nan}
