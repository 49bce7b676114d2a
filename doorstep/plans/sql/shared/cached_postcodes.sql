-- The deciding answer for each address that was asked for.
SELECT address_key, postcode, response_id, count(*) OVER (PARTITION BY address_key) AS requests
FROM {geocoder_answers}
QUALIFY row_number() OVER (PARTITION BY address_key ORDER BY requested_at, response_id) = 1
