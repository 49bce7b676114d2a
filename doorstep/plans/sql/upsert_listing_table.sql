SELECT clean.*, min(scrape_timestamp) OVER listing AS first_scraped,
    scrape_timestamp AS last_scraped, run_id AS last_run_id
FROM {cleaned_rows}
WHERE kept
WINDOW listing AS (PARTITION BY property_id)
QUALIFY row_number() OVER (listing ORDER BY scrape_timestamp DESC, run_id DESC, row_no DESC) = 1
