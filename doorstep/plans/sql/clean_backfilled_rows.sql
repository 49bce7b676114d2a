SELECT DISTINCT run_id, row_no, clean.* REPLACE (postcode AS postal_code)
FROM {cleaned_rows} JOIN {lookups} USING (run_id, row_no)
WHERE outcome = 'found' AND is_home AND pounds >= 100000 AND has_image
