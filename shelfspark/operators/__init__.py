"""Analytics transformations that take a warehouse or DataFrames and return a DataFrame."""
