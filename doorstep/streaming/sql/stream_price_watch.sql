SELECT property_id, first(pounds ORDER BY scrape_timestamp, run_id, row_no) AS first_price,
    last(pounds ORDER BY scrape_timestamp, run_id, row_no) AS latest_price,
    max(pounds) AS peak_price, peak_price - latest_price AS reduction,
    max(scrape_timestamp) AS last_scraped
FROM {parsed_rows} WHERE pounds > 0 GROUP BY property_id
