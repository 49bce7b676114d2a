SELECT *,
    row_number() OVER (PARTITION BY run_id, property_id ORDER BY line_no) > 1 AS is_repeat,
    regexp_full_match(property_id, '[0-9]+') AS is_digits
FROM {id_entries}
