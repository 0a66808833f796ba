"""Analytics over the fact tables. Each function takes DataFrames and returns a DataFrame."""
