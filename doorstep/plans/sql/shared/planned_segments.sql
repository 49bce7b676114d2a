-- The price segments that each run with a large search starts from.
SELECT run_id, stem, step_no, bounds[step_no] AS price_min, bounds[step_no + 1] AS price_max
FROM (
    SELECT *, unnest(range(1, len(bounds))) AS step_no
    FROM (
        SELECT run_id, url || if(contains(url, '?'), '&', '?') AS stem,
            coalesce(
                price_breakpoints,
                (SELECT list_append(list(bound ORDER BY bound), NULL) FROM {default_breakpoints})
            ) AS bounds
        FROM crawl_runs JOIN {first_answers} USING (run_id)
        WHERE url = search_url AND total > 1000 AND NOT test_mode
    )
)
