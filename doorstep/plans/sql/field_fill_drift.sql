WITH weeks AS (
    SELECT date_trunc('week', scrape_day)::DATE AS week_start, field_name, count(*) AS raw_rows,
        count(nullif(content, '')) AS filled
    FROM {raw_fields} WHERE scrape_day IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT *, filled / raw_rows AS fill_rate, (
        SELECT sum(filled) / sum(raw_rows) FROM weeks earlier
        WHERE earlier.field_name = weeks.field_name
            AND weeks.week_start - earlier.week_start BETWEEN 7 AND 28
    ) AS earlier_rate
    FROM weeks
)
SELECT *, coalesce(fill_rate < earlier_rate / 2, false) AS alert FROM rates
