SELECT run_id, row_no, property_id, reasons[1] AS first_reason, reasons, pounds AS parsed_price
FROM (
    SELECT *,
        if(is_home, [], ['listing_type']) || if(pounds >= 100000, [], ['price'])
            || if(has_postcode, [], ['postcode']) || if(has_image, [], ['image']) AS reasons
    FROM {distinct_rows}
)
WHERE len(reasons) > 0
