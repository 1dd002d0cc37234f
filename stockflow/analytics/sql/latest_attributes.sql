SELECT * FROM attributes
