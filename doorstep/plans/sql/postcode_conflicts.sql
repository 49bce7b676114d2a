SELECT property_id, property_address, postal_code_raw,
    regexp_extract(upper(property_address), '(^|{space})([A-Z]{1,2}[0-9][A-Z0-9]?){space}*$', 2)
        AS address_district,
    district AS postcode_district,
    regexp_extract(address_district, '^[A-Z]*') = postal_area AS same_area
FROM {newest_rows}
WHERE address_district <> '' AND address_district <> district
