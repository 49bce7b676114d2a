-- One row for each field of each distinct raw row.
SELECT run_id, row_no, scrape_day, unnest(json_keys(fields)) AS field_name,
    unnest(range(1, 29))::INTEGER AS field_no,
    coalesce(unnest(json_extract_string(fields, '$.*')), '') AS content
FROM (
    SELECT run_id, row_no, to_json(struct_pack(*COLUMNS(* EXCLUDE (run_id, row_no)))) AS fields,
        try_cast(regexp_extract(scrape_timestamp, '^\d{4}-\d\d-\d\d') AS DATE) AS scrape_day
    FROM (SELECT DISTINCT * FROM raw_listings)
)
