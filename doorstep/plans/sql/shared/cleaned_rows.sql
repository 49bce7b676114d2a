-- Every raw row with its clean columns, and whether the default settings keep it.
SELECT *,
    is_home AND pounds >= 100000 AND has_postcode AND has_image AS kept,
    struct_pack(
        original_property_id := property_id,
        property_id := property_id,
        listing_name := left(coalesce(listing_name, ''), 50),
        property_address := left(coalesce(property_address, ''), 150),
        postal_code := postal_code_raw,
        source_url := source_url,
        date_added := coalesce(strftime(posted_day, '%d/%m/%Y'), ''),
        property_description := left(coalesce(property_description, ''), 20000),
        image_url := regexp_replace(image_url_raw, '/u/\p{Nd}+/\p{Nd}+/', '/u/1600/1200/'),
        num_beds := beds,
        num_baths := if(coalesce(num_baths_raw, '') IN ('', '0'), '1', num_baths_raw),
        broker_name := left(coalesce(broker_name, ''), 75),
        broker_phone := left(coalesce(broker_phone, ''), 30),
        price := pounds::VARCHAR,
        square_footage := left(coalesce(
            nullif(square_footage_raw, ''),
            replace(
                regexp_extract(property_description, '([\p{Nd},]+){space}*sq\.?{space}*ft', 1), ',', ''
            ),
            ''
        ), 20),
        council_tax_band := if(regexp_full_match(trimmed_band, '[A-H]'), trimmed_band, 'Ask agent'),
        features_json := coalesce(features_json, ''),
        num_images := coalesce(nullif(num_images, ''), '0'),
        all_image_urls_json := coalesce(all_image_urls_json, ''),
        tenure_type := CASE
            WHEN trimmed_tenure IN ('Freehold', 'Share of freehold') THEN trimmed_tenure
            WHEN starts_with(trimmed_tenure, 'Leasehold') THEN 'Leasehold'
            ELSE 'Ask agent'
        END,
        lease_years_remaining := nullif(regexp_extract(tenure, '\((\p{Nd}+){space}+years?\)', 1), '')
    ) AS clean
FROM {parsed_rows}
