SELECT coalesce(broker_name, '') AS broker_name, count(*) AS raw_rows,
    count(*) FILTER (coalesce(num_beds_raw, '') IN ('', '0')) AS beds_defaulted,
    count(*) FILTER (coalesce(num_baths_raw, '') IN ('', '0')) AS baths_defaulted,
    count(*) FILTER (coalesce(square_footage_raw, '') = '' AND clean.square_footage <> '')
        AS size_from_text,
    count(*) FILTER (clean.tenure_type = 'Ask agent') AS tenure_unknown,
    count(*) FILTER (clean.council_tax_band = 'Ask agent') AS band_unknown,
    count(*) FILTER (posted_day IS NULL) AS date_unreadable,
    count(*) FILTER (
        length(listing_name) > 50 OR length(property_address) > 150
        OR length(property_description) > 20000 OR length(broker_name) > 75
        OR length(broker_phone) > 30 OR length(square_footage_raw) > 20
    ) AS text_cut
FROM (SELECT DISTINCT * FROM {cleaned_rows})
GROUP BY 1
