-- Current listings with a district, a floor area and a price that counts.
SELECT *, pounds / floor_sq_ft AS rate FROM {newest_rows}
WHERE district IS NOT NULL AND floor_sq_ft IS NOT NULL AND pounds >= 100000
