SELECT run_id, count(*) AS raw_rows,
    count(*) FILTER (filters_passed >= 1) AS after_type,
    count(*) FILTER (filters_passed >= 2) AS after_price,
    count(*) FILTER (filters_passed >= 3) AS after_postcode,
    count(*) FILTER (filters_passed >= 4) AS after_prefix,
    count(*) FILTER (filters_passed >= 5) AS after_image
FROM {rows_judged_by_run} GROUP BY run_id
