"""Table jobs. Each function takes DataFrames and returns a DataFrame."""
