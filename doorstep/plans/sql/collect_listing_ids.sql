SELECT run_id, property_id,
    row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, fetch_id, place) AS position,
    fetch_id AS first_fetch_id, pages_seen
FROM (
    SELECT *, count(DISTINCT fetch_id) OVER (PARTITION BY run_id, property_id) AS pages_seen
    FROM {sightings}
    QUALIFY row_number() OVER (
        PARTITION BY run_id, property_id ORDER BY fetched_at, fetch_id, place
    ) = 1
)
