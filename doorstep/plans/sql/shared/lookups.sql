-- Each raw row that has an address but no postcode, and what the cache holds for it.
WITH streets AS (
    SELECT DISTINCT run_id, row_no, property_id, scrape_timestamp, location_name,
        regexp_replace(
            regexp_replace(property_address, '(?i)[A-Z]{1,2}\p{Nd}[A-Z\p{Nd}]?{space}*$', ''),
            '^{space}+|{space}+$', '', 'g'
        ) AS street
    FROM raw_listings LEFT JOIN crawl_runs USING (run_id)
    WHERE coalesce(postal_code_raw, '') = '' AND property_address <> ''
), keyed AS (
    SELECT *, regexp_replace(
        CASE WHEN location_name <> ''
            THEN regexp_replace(street, '(?i),?{space}*' || regexp_escape(location_name) || '$', '')
            ELSE street
        END, '{space}+$', ''
    ) AS address_key
    FROM streets
)
SELECT keyed.*, coalesce(cache.postcode, '') AS postcode,
    CASE
        WHEN keyed.address_key = '' THEN 'no_key'
        WHEN cache.postcode IS NULL THEN 'unasked'
        WHEN cache.postcode = '' THEN 'miss'
        ELSE 'found'
    END AS outcome
FROM keyed LEFT JOIN {cached_postcodes} cache ON cache.address_key = nullif(keyed.address_key, '')
