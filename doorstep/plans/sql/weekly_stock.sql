WITH listings AS (
    SELECT last(district ORDER BY scrape_timestamp, run_id, row_no) AS district,
        date_trunc('week', min(scrape_day))::TIMESTAMP AS first_week,
        date_trunc('week', max(scrape_day))::TIMESTAMP AS last_week
    FROM {parsed_rows} WHERE scrape_day IS NOT NULL GROUP BY property_id
)
SELECT district, monday::DATE AS week_start, count(*) AS on_market,
    count(*) FILTER (monday = first_week) AS arrived, count(*) FILTER (monday = last_week) AS departed
FROM (SELECT *, unnest(generate_series(first_week, last_week, INTERVAL 7 DAY)) AS monday FROM listings)
WHERE district IS NOT NULL
GROUP BY 1, 2
