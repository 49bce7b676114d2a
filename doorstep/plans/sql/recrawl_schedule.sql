WITH sizes AS (
    SELECT run_id, count(DISTINCT property_id) AS listings FROM raw_listings GROUP BY run_id
), changed AS (
    SELECT run_id, count(*) AS changes FROM {run_to_run_changes} GROUP BY run_id
), crawls AS (
    SELECT search_url, listings, changes, make_timestamp(epoch_us(started_at))::DATE AS started_on,
        lead(started_on) OVER (PARTITION BY search_url ORDER BY started_at, run_id) AS next_on
    FROM crawl_runs JOIN sizes USING (run_id) LEFT JOIN changed USING (run_id)
    WHERE search_url IS NOT NULL AND NOT test_mode
), searches AS (
    SELECT search_url, count(*) AS crawls, max(started_on) AS last_crawl,
        coalesce(sum(changes), 0)::BIGINT AS changes,
        coalesce(sum(listings * (next_on - started_on)), 0)::BIGINT AS listing_days
    FROM crawls GROUP BY search_url
)
SELECT *,
    CASE WHEN listing_days = 0 THEN 28 WHEN changes = 0 THEN 90
        ELSE least(greatest(listing_days // (4 * changes), 1), 90)
    END::INTEGER AS wait_days,
    last_crawl + wait_days AS due_on
FROM searches
