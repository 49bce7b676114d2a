SELECT window_start, count(*) AS responses, count(*) FILTER (is_blocked) AS blocked,
    count(*) FILTER (NOT is_blocked AND NOT good) AS other_failures,
    blocked / responses AS blocked_share
FROM (
    SELECT blocked AS is_blocked, good,
        to_timestamp(epoch_us(fetched_at) // 300000000 * 300 - unnest([0, 300])) AS window_start
    FROM {responses}
)
GROUP BY window_start
