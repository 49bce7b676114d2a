SELECT bound AS min_price, count(row_no) AS kept_rows,
    count(DISTINCT property_id) AS kept_listings, count(DISTINCT run_id) AS kept_runs
FROM (SELECT bound FROM {default_breakpoints} UNION ALL SELECT 0)
LEFT JOIN (SELECT * FROM {distinct_rows} WHERE is_home AND has_postcode AND has_image)
    ON pounds >= bound
GROUP BY bound
