WITH numbered AS (
    SELECT *, coalesce(lead(good) OVER in_run, false) AS good_follows,
        row_number() OVER in_run
            - row_number() OVER (PARTITION BY run_id, good ORDER BY fetched_at, fetch_id) AS stretch
    FROM {responses} WHERE page_kind = 'detail'
    WINDOW in_run AS (PARTITION BY run_id ORDER BY fetched_at, fetch_id)
)
SELECT run_id, first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id,
    min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS responses,
    count(DISTINCT property_id) AS listings, bool_or(good_follows) AS recovered
FROM numbered WHERE NOT good GROUP BY run_id, stretch HAVING count(*) >= 3
