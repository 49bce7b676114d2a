WITH RECURSIVE answers AS {first_answers}, reached AS (
    SELECT run_id, stem, price_min, price_max, 0 AS depth
    FROM {planned_segments} WHERE price_min IS NOT NULL
    UNION ALL
    SELECT run_id, stem, unnest([price_min, middle]), unnest([middle, price_max]), depth + 1
    FROM (
        SELECT *, (price_min + (price_max::HUGEINT - price_min) // 2)::BIGINT AS middle
        FROM reached JOIN answers USING (run_id)
        WHERE url = concat(stem, 'price_min=', price_min, '&price_max=', price_max, '&view_type=list')
            AND total > 1000 AND price_max::HUGEINT - price_min >= 2
    )
), segments AS (
    SELECT run_id,
        concat(stem, 'price_min=', price_min, '&price_max=', price_max, '&view_type=list') AS url,
        price_min, price_max, min(depth) AS depth
    FROM reached GROUP BY ALL
)
SELECT segments.*, total AS result_count,
    CASE
        WHEN total IS NULL THEN 'missing'
        WHEN total <= 1000 THEN 'complete'
        WHEN price_max::HUGEINT - price_min >= 2 THEN 'split'
        ELSE 'over_cap'
    END AS outcome
FROM segments LEFT JOIN answers USING (run_id, url)
