-- Every raw row, copies included, with the values that jobs read from its texts.
SELECT *,
    regexp_extract(district, '^[A-Z]*') AS postal_area,
    CASE WHEN stated_area BETWEEN 100 AND 100000 THEN stated_area::INTEGER END AS floor_sq_ft
FROM (
    SELECT *,
        coalesce(CASE
            WHEN regexp_full_match(replace(price, ',', ''), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(trunc(try_cast(replace(price, ',', '') AS DOUBLE)) AS BIGINT)
        END, 0) AS pounds,
        CASE WHEN length(replace(postal_code_raw, ' ', '')) >= 5
            THEN left(replace(upper(postal_code_raw), ' ', ''), -3)
        END AS district,
        coalesce(nullif(regexp_extract(upper(postal_code_raw), '^[A-Z]*'), ''), 'none') AS area_label,
        if(coalesce(num_beds_raw, '') IN ('', '0'), '1', num_beds_raw) AS beds,
        try_cast(replace(coalesce(
            nullif(regexp_extract(square_footage_raw, '([0-9][0-9,]*){space}*sq\.?{space}*ft', 1), ''),
            regexp_extract(property_description, '([0-9][0-9,]*){space}*sq\.?{space}*ft', 1)
        ), ',', '') AS BIGINT) AS stated_area,
        try_cast(regexp_extract(scrape_timestamp, '^\d{4}-\d\d-\d\d') AS DATE) AS scrape_day,
        try_cast(regexp_extract(date_posted, '^\d{4}-\d\d-\d\d') AS DATE) AS posted_day,
        regexp_replace(coalesce(tenure, ''), '^{space}+|{space}+$', '', 'g') AS trimmed_tenure,
        regexp_replace(coalesce(council_tax_band, ''), '^{space}+|{space}+$', '', 'g') AS trimmed_band,
        trim(regexp_replace(lower(broker_name), '{space}+', ' ', 'g'), ' ') AS broker,
        coalesce(listing_name, '') <> ''
            AND NOT regexp_matches(lower(listing_name), 'land for sale|plot for sale|land to rent')
            AS is_home,
        coalesce(postal_code_raw, '') <> '' AS has_postcode,
        coalesce(image_url_raw, '') <> '' AS has_image,
        CASE WHEN try(json_type(features_json)) = 'ARRAY'
            AND list_has_all(['VARCHAR'], try(json_type(features_json, '$[*]')))
            THEN try(from_json(features_json, '["VARCHAR"]')) ELSE []
        END AS features,
        CASE WHEN try(json_type(all_image_urls_json)) = 'ARRAY'
            AND list_has_all(['VARCHAR'], try(json_type(all_image_urls_json, '$[*]')))
            THEN try(from_json(all_image_urls_json, '["VARCHAR"]')) ELSE []
        END AS image_urls
    FROM raw_listings
)
