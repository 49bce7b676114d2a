SELECT run_id, role, run_id || '_' || role || '.html' AS file_name, html, length(html) AS chars,
    len(list_distinct(regexp_extract_all(html, '/details/([0-9]+)/', 1))) AS id_count
FROM (
    SELECT *,
        CASE
            WHEN page_kind = 'detail' THEN 'detail'
            WHEN NOT contains(url, 'price_min=') AND NOT contains(url, 'pn=') THEN 'search'
            WHEN contains(url, 'price_min=') AND NOT contains(url, 'pn=') THEN 'segment'
            WHEN contains(url, 'price_min=') AND ends_with(url, '&pn=2') THEN 'segment_page_2'
        END AS role
    FROM {responses}
)
WHERE role IS NOT NULL AND html <> ''
QUALIFY row_number() OVER (PARTITION BY run_id, role ORDER BY fetched_at, fetch_id) = 1
