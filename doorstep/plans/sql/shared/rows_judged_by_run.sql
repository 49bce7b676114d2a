-- Every raw row once, with how many filters in a row it passes under its run's settings.
SELECT DISTINCT run_id, row_no, property_id, clean, coalesce(xor_key_flag, xor_key, 0) AS id_key,
    CASE
        WHEN len(list_filter(
            coalesce(excluded_listing_types, ['land for sale', 'plot for sale', 'land to rent']),
            lambda kind: kind IS NOT NULL
                AND coalesce(contains(lower(nullif(listing_name, '')), kind), true)
        )) > 0 THEN 0
        WHEN pounds < coalesce(min_price, 100000) THEN 1
        WHEN NOT has_postcode THEN 2
        WHEN len(list_filter(
            excluded_postcode_prefixes,
            lambda prefix: starts_with(replace(upper(postal_code_raw), ' ', ''), prefix)
        )) > 0 THEN 3
        WHEN NOT has_image THEN 4
        ELSE 5
    END AS filters_passed
FROM {cleaned_rows} LEFT JOIN crawl_runs USING (run_id)
