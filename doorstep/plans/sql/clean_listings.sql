SELECT clean.* FROM {cleaned_rows} WHERE kept
