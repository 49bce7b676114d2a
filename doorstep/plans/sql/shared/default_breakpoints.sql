-- The lower bounds of the default price segments.
SELECT 1000 * unnest([
    100, 200, 300, 400, 500, 600, 700, 800, 900, 1000, 1250, 1500, 1750, 2000, 2500, 3000, 3500,
    4000, 5000, 6000, 7000, 8000, 10000, 15000
])::BIGINT AS bound
