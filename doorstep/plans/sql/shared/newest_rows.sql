-- Each listing's newest raw row.
SELECT * FROM {parsed_rows}
QUALIFY row_number() OVER (
    PARTITION BY property_id ORDER BY scrape_timestamp DESC, run_id DESC, row_no DESC
) = 1
