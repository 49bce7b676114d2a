SELECT run_id, step_no, 'segment' AS kind,
    concat(stem, 'price_min=', price_min, '&price_max=', price_max, '&view_type=list') AS url
FROM {planned_segments}
UNION ALL
SELECT run_id, page_no - 1, 'page', url || if(contains(url, '?'), '&', '?') || 'pn=' || page_no
FROM (
    SELECT run_id, url, unnest(generate_series(2, (total + 24) // 25)) AS page_no
    FROM crawl_runs JOIN {first_answers} USING (run_id)
    WHERE url = search_url AND if(
        test_mode,
        len(list_distinct(regexp_extract_all(html, '/details/([0-9]+)/', 1))) < 50,
        total <= 1000
    )
)
