SELECT run_id, property_id, min(fetched_at) AS first_seen,
    first(fetch_id ORDER BY fetched_at, fetch_id) AS first_fetch_id
FROM {sightings} GROUP BY run_id, property_id
