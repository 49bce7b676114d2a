WITH listings AS (
    SELECT run_id, property_id, arg_max(pounds, row_no) AS pounds FROM {parsed_rows} GROUP BY ALL
), pairs AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY search_url ORDER BY started_at, run_id)
        AS previous_run_id
    FROM crawl_runs
    WHERE search_url IS NOT NULL AND NOT test_mode AND run_id IN (SELECT run_id FROM listings)
    QUALIFY previous_run_id IS NOT NULL
), earlier AS (
    SELECT pairs.*, property_id, pounds AS old_price
    FROM pairs JOIN listings ON listings.run_id = previous_run_id
), later AS (
    SELECT pairs.*, property_id, pounds AS new_price FROM pairs JOIN listings USING (run_id)
)
SELECT run_id, previous_run_id, property_id,
    CASE WHEN old_price IS NULL THEN 'added' WHEN new_price IS NULL THEN 'removed' ELSE 'repriced' END
        AS change,
    old_price, new_price
FROM earlier FULL JOIN later USING (run_id, previous_run_id, property_id)
WHERE old_price IS NULL OR new_price IS NULL
    OR old_price <> new_price AND old_price > 0 AND new_price > 0
