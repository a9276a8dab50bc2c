"""Read-only reports on a store. Each report takes DataFrames and returns a DataFrame."""
