WITH listings AS {sized_listings}, nearest AS (
    SELECT own.property_id, other.property_id AS other_id, other.rate AS other_rate,
        row_number() OVER (
            PARTITION BY own.property_id
            ORDER BY abs(own.floor_sq_ft - other.floor_sq_ft), other.property_id
        ) AS place
    FROM listings own JOIN listings other USING (district, beds)
    WHERE own.property_id <> other.property_id
    QUALIFY place <= 5
)
SELECT property_id, pounds AS price,
    coalesce(list(other_id ORDER BY place) FILTER (place IS NOT NULL), []) AS comparable_ids,
    avg(other_rate) * floor_sq_ft AS implied_price
FROM listings LEFT JOIN nearest USING (property_id)
GROUP BY property_id, pounds, floor_sq_ft
