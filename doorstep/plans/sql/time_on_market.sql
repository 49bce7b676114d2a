WITH listings AS (
    SELECT property_id, min(posted_day) AS posted, min(scrape_day) AS first_seen,
        max(scrape_day) AS last_seen, count(DISTINCT run_id) AS runs,
        last(run_id ORDER BY scrape_timestamp, run_id, row_no) AS last_run
    FROM {parsed_rows} WHERE scrape_day IS NOT NULL GROUP BY property_id
)
SELECT property_id, posted, first_seen, last_seen,
    (last_seen - least(posted, first_seen))::INTEGER AS days_listed, runs,
    EXISTS (
        FROM crawl_runs own JOIN crawl_runs later USING (search_url)
        WHERE own.run_id = last_run AND later.started_at > own.started_at AND NOT later.test_mode
            AND later.run_id IN (SELECT run_id FROM raw_listings)
    ) AS gone
FROM listings
