WITH $clean_fertilizer
SELECT * EXCLUDE (processed) FROM clean_fertilizer
