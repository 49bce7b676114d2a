SELECT run_id, row_no, raw_listings.property_id,
    coalesce(nullif(postal_code_raw, ''), postcode, '') AS postal_code,
    CASE WHEN postal_code_raw <> '' THEN 'row' WHEN outcome = 'found' THEN 'lookup' ELSE 'none' END
        AS origin
FROM raw_listings LEFT JOIN {lookups} USING (run_id, row_no)
