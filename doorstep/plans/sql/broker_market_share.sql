WITH kept AS (
    SELECT * FROM {newest_rows} WHERE district IS NOT NULL AND broker <> '' AND pounds >= 100000
), in_area AS (
    SELECT postal_area, broker, count(*) AS listings,
        count(*) / sum(count(*)) OVER (PARTITION BY postal_area) AS share,
        (rank() OVER (PARTITION BY postal_area ORDER BY count(*) DESC))::INTEGER AS area_rank,
        quantile_cont(pounds, 0.5) AS median_price
    FROM kept GROUP BY postal_area, broker
), overall AS (
    SELECT broker, count(*) AS overall_listings, quantile_cont(pounds, 0.5) AS overall_median_price
    FROM kept GROUP BY broker
)
SELECT * FROM in_area JOIN overall USING (broker)
