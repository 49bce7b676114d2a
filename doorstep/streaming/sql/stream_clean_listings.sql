SELECT run_id, row_no, clean.* FROM {cleaned_rows} WHERE kept
