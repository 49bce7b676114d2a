WITH answers AS {first_answers}, pages AS (
    SELECT run_id, url AS base_url, unnest(generate_series(2, (total + 24) // 25)) AS page_no
    FROM answers WHERE NOT contains(url, '?pn=') AND NOT contains(url, '&pn=')
), urls AS (
    SELECT *, base_url || if(contains(base_url, '?'), '&', '?') || 'pn=' || page_no AS page_url
    FROM pages
)
SELECT *, EXISTS (FROM answers WHERE answers.run_id = urls.run_id AND url = page_url) AS fetched
FROM urls
