-- The first good response to each search request.
SELECT run_id, url, html, coalesce(reported, 0) AS total
FROM {responses}
WHERE page_kind = 'search' AND good
QUALIFY row_number() OVER (PARTITION BY run_id, url ORDER BY fetched_at, fetch_id) = 1
