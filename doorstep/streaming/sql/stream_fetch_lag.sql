WITH seen AS (
    SELECT run_id, property_id, min(fetched_at) AS first_seen FROM {sightings} GROUP BY ALL
)
SELECT seen.run_id, seen.property_id, first_seen, min(page.fetched_at) AS fetched_at,
    (epoch_us(min(page.fetched_at)) - epoch_us(first_seen)) / 1e6 AS wait_seconds
FROM seen LEFT JOIN (SELECT * FROM {responses} WHERE page_kind = 'detail' AND good) page
    ON page.run_id = seen.run_id AND page.property_id = seen.property_id
    AND epoch_us(page.fetched_at) - epoch_us(first_seen) BETWEEN 0 AND 86400000000
GROUP BY 1, 2, 3
