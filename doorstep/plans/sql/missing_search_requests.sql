WITH answers AS {first_answers}, segments AS {replay_price_segments}, paged AS (
    SELECT run_id, url, total FROM crawl_runs JOIN answers USING (run_id)
    WHERE url = search_url AND total <= 1000
    UNION ALL
    SELECT run_id, url, result_count FROM segments
    WHERE outcome IN ('complete', 'over_cap')
), needed AS (
    SELECT run_id, search_url AS url, 'search' AS kind, false AS beyond_cap FROM crawl_runs
    UNION ALL
    SELECT run_id, url, 'segment', false FROM segments
    UNION ALL
    SELECT run_id, url || if(contains(url, '?'), '&', '?') || 'pn=' || page_no, 'page', page_no > 40
    FROM (SELECT *, unnest(generate_series(2, (total + 24) // 25)) AS page_no FROM paged)
)
SELECT * FROM needed ANTI JOIN answers USING (run_id, url)
WHERE run_id IN (SELECT run_id FROM {validate_run_requests} WHERE action = 'search')
