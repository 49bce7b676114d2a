SELECT * FROM {cached_postcodes}
