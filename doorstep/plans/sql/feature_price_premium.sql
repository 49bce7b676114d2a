WITH kept AS (
    SELECT property_id, features, count(*) OVER () AS all_listings,
        pounds / quantile_cont(pounds, 0.5) OVER (PARTITION BY district, beds) AS relative_price
    FROM {newest_rows} WHERE district IS NOT NULL AND pounds >= 100000
), mentions AS (
    SELECT DISTINCT property_id, all_listings, relative_price,
        trim(regexp_replace(lower(unnest(features)), '{space}+', ' ', 'g'), ' ') AS feature
    FROM kept
)
SELECT feature, count(*) AS listings, count(*) / max(all_listings) AS share,
    median(relative_price) AS median_relative_price
FROM mentions WHERE feature <> '' GROUP BY feature
