SELECT property_id,
    count(DISTINCT run_id) FILTER (origin = 'search') AS search_runs,
    count(DISTINCT run_id) FILTER (origin = 'file') AS file_runs,
    count(DISTINCT run_id) FILTER (origin = 'raw') AS raw_runs,
    count(DISTINCT run_id) FILTER (origin = 'page') AS page_runs,
    count(DISTINCT run_id) AS runs,
    regexp_full_match(property_id, '[0-9]+') AND raw_runs + page_runs = 0 AS to_fetch
FROM (
    SELECT run_id, property_id, 'search' AS origin FROM {sightings}
    UNION ALL SELECT run_id, property_id, 'file' FROM {id_entries}
    UNION ALL SELECT run_id, property_id, 'raw' FROM raw_listings
    UNION ALL SELECT run_id, property_id, 'page' FROM {responses} WHERE page_kind = 'detail' AND good
)
GROUP BY property_id
