WITH runs AS (
    SELECT run_id, first(reported ORDER BY fetched_at, fetch_id) FILTER (good) AS reported,
        count(DISTINCT url) AS urls, count(DISTINCT url) FILTER (good) AS good_urls
    FROM {responses} WHERE page_kind = 'search' GROUP BY run_id
), ids AS (
    SELECT run_id, count(DISTINCT (fetch_id, property_id)) AS shown, count(DISTINCT property_id) AS found
    FROM {sightings} GROUP BY run_id
)
SELECT run_id, reported, coalesce(shown, 0) AS sightings, coalesce(found, 0) AS collected, urls,
    urls - good_urls AS lost_urls, collected / nullif(reported, 0) AS coverage
FROM runs LEFT JOIN ids USING (run_id)
