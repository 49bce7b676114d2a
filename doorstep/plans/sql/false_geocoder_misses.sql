SELECT address_key, first(status ORDER BY requested_at, response_id) AS first_status,
    first(found ORDER BY requested_at, response_id) FILTER (found <> '') AS postcode
FROM (SELECT * RENAME (postcode AS found) FROM {geocoder_answers})
GROUP BY address_key
HAVING first(found ORDER BY requested_at, response_id) = ''
    AND (postcode IS NOT NULL OR count(*) FILTER (status = 200) = 0)
