SELECT clean.property_id, clean.listing_name, clean.postal_code, area_label AS postal_area,
    clean.broker_name, pounds AS price, posted_day AS date_added,
    try_cast(regexp_extract(clean.num_beds, '^[0-9]{1,9}$') AS INTEGER) AS num_beds,
    try_cast(regexp_extract(clean.num_baths, '^[0-9]{1,9}$') AS INTEGER) AS num_baths,
    try_cast(regexp_extract(clean.num_images, '^[0-9]{1,9}$') AS INTEGER) AS num_images,
    try_cast(regexp_extract(clean.lease_years_remaining, '^[0-9]{1,9}$') AS INTEGER)
        AS lease_years_remaining,
    try_cast(regexp_extract(
        replace(clean.square_footage, ',', ''), '^([0-9]{1,9})($|{space}*sq\.?{space}*ft)', 1
    ) AS INTEGER) AS floor_sq_ft,
    nullif(clean.tenure_type, 'Ask agent') AS tenure_type,
    nullif(clean.council_tax_band, 'Ask agent') AS council_tax_band,
    features, image_urls
FROM {cleaned_rows}
QUALIFY kept AND row_number() OVER (
    PARTITION BY clean.property_id ORDER BY scrape_timestamp DESC, run_id DESC, row_no DESC
) = 1
