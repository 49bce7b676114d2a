SELECT nullif(COLUMNS(* EXCLUDE (run_id, row_no)), '') AS "\0"
FROM (SELECT DISTINCT * FROM raw_listings)
