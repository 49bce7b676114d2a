WITH found AS (
    SELECT run_id, property_id, make_timestamp(epoch_us(min(fetched_at)))::DATE AS found_on
    FROM {sightings} GROUP BY run_id, property_id
), fetches AS (
    SELECT DISTINCT property_id, make_timestamp(epoch_us(fetched_at))::DATE AS last_fetched
    FROM {responses} WHERE page_kind = 'detail' AND good
)
SELECT found.*, last_fetched,
    CASE WHEN last_fetched IS NULL THEN 'new' WHEN found_on - last_fetched > 30 THEN 'stale'
        ELSE 'reuse'
    END AS verdict
FROM found ASOF LEFT JOIN fetches
    ON found.property_id = fetches.property_id AND found_on > last_fetched
