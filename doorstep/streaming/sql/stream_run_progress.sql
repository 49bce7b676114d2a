SELECT run_id, count(*) AS responses, count(*) FILTER (good) AS good_responses,
    count(DISTINCT property_id) AS requested, count(DISTINCT property_id) FILTER (good) AS fetched,
    requested - fetched AS failed,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM {responses} WHERE page_kind = 'detail' GROUP BY run_id
