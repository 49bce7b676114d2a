-- Every geocoder response once, with the postcode that it gives.
SELECT DISTINCT address_query AS address_key, response_id, requested_at, status,
    if(length(letters) >= 5, left(letters, -3) || ' ' || right(letters, 3), tidy) AS postcode
FROM (
    SELECT *, try(json_extract_string(body, '$[0].address.postcode')) AS written,
        CASE WHEN status = 200 AND try(json_type(body, '$[0].address.postcode')) = 'VARCHAR'
            THEN upper(regexp_replace(written, '^{space}+|{space}+$', '', 'g'))
            ELSE ''
        END AS tidy,
        replace(tidy, ' ', '') AS letters
    FROM geocode_responses
)
