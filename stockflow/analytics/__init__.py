"""Reports over the stock history. Each report takes DataFrames and returns a DataFrame."""
