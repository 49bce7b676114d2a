SELECT address_key, count(*) AS waiting_rows, count(DISTINCT property_id) AS listings,
    min(scrape_timestamp) AS first_needed
FROM {lookups} WHERE outcome = 'unasked' GROUP BY address_key
