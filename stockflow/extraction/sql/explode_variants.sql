SELECT * EXCLUDE fetch_id FROM flat_variants
