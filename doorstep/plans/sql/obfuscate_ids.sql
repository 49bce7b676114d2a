SELECT id AS original_property_id, xor(number, 7997)::VARCHAR AS property_id,
    number::VARCHAR AS restored_id, number IS NOT NULL AS valid,
    count(number) OVER (PARTITION BY number) > 1 AS collides, runs
FROM (
    SELECT property_id AS id, count(DISTINCT run_id) AS runs,
        try_cast(regexp_extract(property_id, '^[+-]?[0-9]+$') AS BIGINT) AS number
    FROM raw_listings GROUP BY property_id
)
