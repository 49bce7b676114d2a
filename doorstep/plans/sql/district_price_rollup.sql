SELECT
    CASE grouping(l.postal_area, l.district, l.beds)
        WHEN 0 THEN 'beds' WHEN 1 THEN 'district' WHEN 3 THEN 'area' ELSE 'all'
    END AS level,
    coalesce(l.postal_area, '*') AS postal_area, coalesce(l.district, '*') AS district,
    coalesce(l.beds, '*') AS beds, count(*) AS listings, min(pounds) AS min_price,
    quantile_cont(pounds, 0.25) AS p25, quantile_cont(pounds, 0.5) AS median_price,
    quantile_cont(pounds, 0.75) AS p75, max(pounds) AS max_price, avg(pounds) AS mean_price
FROM {newest_rows} l
WHERE l.district IS NOT NULL AND pounds >= 100000
GROUP BY ROLLUP (l.postal_area, l.district, l.beds)
HAVING count(*) > 0
