WITH numbered AS (
    SELECT property_id, pounds AS price, coalesce(availability, '') AS availability, scrape_timestamp,
        row_number() OVER (PARTITION BY property_id ORDER BY scrape_timestamp, run_id, row_no) AS place
    FROM {distinct_rows}
), stretches AS (
    SELECT *,
        place - row_number() OVER (PARTITION BY property_id, price, availability ORDER BY place)
            AS stretch
    FROM numbered
), versions AS (
    SELECT property_id, price, availability, min(place) AS first_place,
        min(scrape_timestamp) AS valid_from, count(*) AS sightings
    FROM stretches GROUP BY property_id, price, availability, stretch
)
SELECT property_id, row_number() OVER listing AS version_no, price, availability, valid_from,
    lead(valid_from) OVER listing AS valid_to, sightings,
    CASE WHEN price > 0 AND lag(price) OVER listing > 0 THEN price - lag(price) OVER listing END
        AS price_change
FROM versions
WINDOW listing AS (PARTITION BY property_id ORDER BY first_place)
