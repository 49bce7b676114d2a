-- Every link to a listing on a good search response.
SELECT run_id, fetch_id, fetched_at,
    unnest(ids) AS property_id, unnest(range(len(ids))) AS place
FROM (
    SELECT *, regexp_extract_all(html, '/details/([0-9]+)/', 1) AS ids
    FROM {responses} WHERE page_kind = 'search' AND good
)
