WITH RECURSIVE prices AS MATERIALIZED (SELECT pounds FROM {newest_rows}), bands AS (
    SELECT unnest([1000, 25]) AS cap, *, 0 AS depth
    FROM (
        SELECT bound AS price_min, lead(bound) OVER (ORDER BY bound) AS price_max
        FROM {default_breakpoints}
    )
    UNION ALL
    SELECT cap, unnest([price_min, (price_min + price_max) // 2]),
        unnest([(price_min + price_max) // 2, price_max]), depth + 1
    FROM bands
    WHERE price_max - price_min >= 2
        AND cap < (SELECT count(*) FROM prices WHERE pounds >= price_min AND pounds < price_max)
)
SELECT cap, price_min, price_max, count(pounds) AS listings, depth
FROM bands LEFT JOIN prices ON pounds >= price_min AND (pounds < price_max OR price_max IS NULL)
GROUP BY ALL
HAVING price_max IS NULL OR price_max - price_min < 2 OR listings <= cap
