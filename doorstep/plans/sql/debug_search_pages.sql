SELECT fetch_id, length(html) AS chars, coalesce(reported, 0) AS result_count,
    CASE WHEN result_count = 0
        THEN nullif(regexp_extract(html, '\p{Nd}[\p{Nd},]+{space}*results'), '')
    END AS loose_count,
    len(list_distinct(ids)) AS id_count,
    list_filter(ids, lambda id, place: list_position(ids, id) = place)[:5] AS sample_ids,
    if(len(ids) = 0, regexp_extract_all(html, 'href="([^"]*details[^"]*)"', 1)[:10], [])
        AS detail_links
FROM (
    SELECT *, regexp_extract_all(html, '/details/([0-9]+)/', 1) AS ids
    FROM {responses} WHERE page_kind = 'search'
)
