SELECT run_id,
    CASE
        WHEN coalesce(search_url, '') = '' THEN if(ids_file <> '', 'accepted', 'no_input')
        WHEN NOT starts_with(search_url, 'https://') THEN 'not_https'
        WHEN NOT contains(split_part(search_url, '//', 2), '.') THEN 'bad_host'
        ELSE 'accepted'
    END AS verdict,
    CASE WHEN verdict = 'accepted'
        THEN if(ids_file <> '', 'resume', if(test_mode, 'test', 'search'))
    END AS action,
    coalesce(xor_key_flag, xor_key, 0) AS effective_key,
    coalesce(min_price, 100000) AS effective_min_price,
    if(test_mode, 'test_', 'full_')
        || strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d_%H-%M-%S') AS output_label
FROM crawl_runs
