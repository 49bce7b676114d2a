-- Every stored response once, with its flags.
SELECT *, coalesce(status = 200, false) AND NOT blocked AS good
FROM (
    SELECT *,
        coalesce(status = 403, false) OR contains(lower(html), 'cf-challenge')
            OR length(html) < 100000 AND regexp_matches(lower(html), 'just a moment|cloudflare')
            AS blocked,
        length(html) < 100000
            AND regexp_matches(lower(html), 'just a moment|cf-challenge|checking your browser')
            AS challenge,
        try_cast(regexp_extract(html, '>([0-9]+) results</p>', 1) AS BIGINT) AS reported
    FROM (
        SELECT DISTINCT 'search' AS page_kind, * REPLACE (coalesce(html, '') AS html)
        FROM search_pages
        UNION ALL BY NAME
        SELECT DISTINCT 'detail' AS page_kind, * REPLACE (coalesce(html, '') AS html)
        FROM detail_pages
    )
)
