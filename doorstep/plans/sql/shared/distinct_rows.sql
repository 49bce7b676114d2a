-- Every raw row once.
SELECT DISTINCT * FROM {parsed_rows}
