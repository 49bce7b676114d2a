SELECT run_id, field_name, field_no,
    if(length(content) > 120, left(content, 120) || '...', content) AS shown,
    length(content) AS chars
FROM {raw_fields}
QUALIFY row_no = min(row_no) OVER (PARTITION BY run_id)
