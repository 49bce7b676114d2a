SELECT run_id, row_no, property_id, address_key, postcode, outcome FROM {lookups}
