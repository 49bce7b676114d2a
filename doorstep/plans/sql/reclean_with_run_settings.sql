WITH kept AS (
    SELECT *,
        CASE WHEN id_key = 0 THEN property_id
            WHEN regexp_full_match(property_id, '[+-]?[0-9]+')
            THEN xor(try_cast(property_id AS BIGINT), id_key)::VARCHAR
        END AS hidden_id
    FROM {rows_judged_by_run} WHERE filters_passed = 5
)
SELECT run_id, row_no, clean.* REPLACE (hidden_id AS property_id)
FROM kept
WHERE run_id NOT IN (SELECT run_id FROM kept WHERE hidden_id IS NULL AND property_id <> '')
