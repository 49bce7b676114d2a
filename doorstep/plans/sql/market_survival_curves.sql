WITH listings AS (
    SELECT days_listed, gone, unnest([
        coalesce(nullif(regexp_extract(upper(postal_code_raw), '^[A-Z]*'), ''), 'none'), '*'
    ]) AS postal_area
    FROM {time_on_market} JOIN {newest_rows} USING (property_id)
), steps AS (
    SELECT postal_area, days_listed,
        (sum(count(*)) OVER (PARTITION BY postal_area ORDER BY days_listed DESC))::BIGINT AS at_risk,
        count(*) FILTER (gone) AS departed, count(*) FILTER (NOT gone) AS still_listed
    FROM listings GROUP BY postal_area, days_listed
)
SELECT *, product((at_risk - departed) / at_risk)
    OVER (PARTITION BY postal_area ORDER BY days_listed) AS survival
FROM steps
