SELECT run_id, batch_no, min(line_no) AS first_line_no, count(*) AS id_count,
    list(property_id ORDER BY line_no) AS property_ids
FROM {id_batch_entries}
GROUP BY ALL
