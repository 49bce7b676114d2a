WITH centred AS (
    SELECT property_id, district, beds, pounds AS price, count(*) OVER alike AS group_size,
        ln(pounds) - median(ln(pounds)) OVER alike AS gap
    FROM {newest_rows} WHERE district IS NOT NULL AND pounds > 0
    WINDOW alike AS (PARTITION BY district, beds)
)
SELECT * EXCLUDE (gap),
    0.6745 * gap / nullif(median(abs(gap)) OVER (PARTITION BY district, beds), 0) AS score
FROM centred
QUALIFY group_size >= 10 AND abs(score) > 3.5
