SELECT * FROM flat_variants
