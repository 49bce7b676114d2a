SELECT district,
    (row_number() OVER (PARTITION BY district ORDER BY rate, property_id))::INTEGER AS value_rank,
    property_id, pounds AS price, floor_sq_ft, rate AS price_per_sq_ft,
    median(rate) OVER (PARTITION BY district) AS district_median
FROM {sized_listings}
QUALIFY value_rank <= 10
