WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, property_id ORDER BY fetched_at, fetch_id) AS try_no
    FROM {responses} WHERE page_kind = 'detail'
), listings AS (
    SELECT run_id, count(*) AS tries, min(try_no) FILTER (good) AS first_good,
        (epoch_us(min(fetched_at) FILTER (good)) - epoch_us(min(fetched_at))) / 1e6 AS waited
    FROM numbered GROUP BY run_id, property_id
)
SELECT run_id, count(*) AS listings, count(*) FILTER (first_good = 1) AS at_once,
    count(*) FILTER (first_good > 1) AS recovered, count(*) FILTER (first_good IS NULL) AS lost,
    sum(tries)::BIGINT AS responses, coalesce(sum(tries - first_good), 0)::BIGINT AS needless,
    avg(waited) FILTER (first_good > 1) AS mean_recovery_seconds
FROM listings GROUP BY run_id
