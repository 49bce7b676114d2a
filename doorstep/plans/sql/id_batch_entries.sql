SELECT run_id, ((position - 1) // batch_size + 1)::INTEGER AS batch_no, line_no, property_id
FROM (SELECT *, (count(*) OVER (PARTITION BY run_id) + 24) // 25 AS batch_size FROM {id_entries})
