WITH uses AS (
    SELECT property_id, url, string_split(url, '/')[-1] AS photo,
        regexp_extract(url, '/([0-9]{1,9})/([0-9]{1,9})/[^/]*$', ['width', 'height']) AS size,
        coalesce(try_cast(size['width'] AS BIGINT) * try_cast(size['height'] AS BIGINT), 0)
            AS pixels
    FROM (SELECT property_id, unnest(image_urls) AS url FROM {parsed_rows})
)
SELECT photo, last(url ORDER BY pixels, url) AS url, count(DISTINCT property_id) AS listings,
    listings > 10 AS is_stock
FROM uses WHERE photo <> '' GROUP BY photo
