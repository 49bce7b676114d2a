WITH shown AS (
    SELECT * FROM (
        SELECT DISTINCT search_url, property_id FROM {sightings} JOIN crawl_runs USING (run_id)
        WHERE search_url IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY property_id) <= 50
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY search_url) AS listings FROM shown
)
SELECT a.search_url AS search_a, b.search_url AS search_b, a.listings AS listings_a,
    b.listings AS listings_b, count(*) AS shared,
    count(*) / (a.listings + b.listings - count(*)) AS overlap
FROM sized a JOIN sized b ON a.property_id = b.property_id AND a.search_url < b.search_url
GROUP BY 1, 2, 3, 4
