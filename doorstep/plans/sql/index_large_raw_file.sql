WITH records AS (
    SELECT DISTINCT run_id, row_no, nullif(COLUMNS(* EXCLUDE (run_id, row_no)), '') AS "\0"
    FROM raw_listings
), fields AS (
    FROM records UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (run_id, row_no))))
), sizes AS (
    -- A comma follows every field but the last, which has CR and LF.
    SELECT run_id, row_no, sum(strlen(name) + 1) + 1 AS header_bytes,
        sum(1 + CASE
            WHEN regexp_matches(value, '[,"\r\n]') THEN strlen(replace(value, '"', '""')) + 2
            ELSE coalesce(strlen(value), 0)
        END) + 1 AS bytes
    FROM fields GROUP BY run_id, row_no
)
SELECT row_number() OVER in_order AS record_no,
    (header_bytes + sum(bytes) OVER in_order - bytes)::BIGINT AS byte_offset,
    records.* EXCLUDE (run_id, row_no)
FROM records JOIN sizes USING (run_id, row_no)
WINDOW in_order AS (ORDER BY run_id, row_no)
