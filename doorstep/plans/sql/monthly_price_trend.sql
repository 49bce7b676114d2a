WITH kept AS (
    SELECT property_id, postal_area, pounds, date_trunc('month', scrape_day)::DATE AS month_start
    FROM {parsed_rows} WHERE scrape_day IS NOT NULL
    QUALIFY district IS NOT NULL AND pounds >= 100000 AND row_number() OVER (
        PARTITION BY property_id, month_start ORDER BY scrape_timestamp DESC, run_id DESC, row_no DESC
    ) = 1
)
SELECT kept.postal_area, kept.month_start, count(*) AS listings,
    quantile_cont(kept.pounds, 0.5) AS median_price, count(earlier.pounds) AS matched,
    exp(avg(ln(kept.pounds / earlier.pounds))) AS like_for_like
FROM kept LEFT JOIN kept earlier
    ON earlier.property_id = kept.property_id
    AND earlier.month_start + INTERVAL 1 MONTH = kept.month_start
GROUP BY 1, 2
