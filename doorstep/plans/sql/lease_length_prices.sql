SELECT years // 10 * 10 AS years_from, count(*) AS listings, median(rate) AS median_rate,
    median(relative_rate) AS median_relative_rate
FROM (
    SELECT *, rate / median(rate) OVER (PARTITION BY district) AS relative_rate,
        try_cast(regexp_extract(tenure, '\(([0-9]{1,4}){space}+years?\)', 1) AS INTEGER) AS years
    FROM {sized_listings}
)
WHERE starts_with(trimmed_tenure, 'Leasehold') AND years IS NOT NULL
GROUP BY 1
