"""DataFrame operators of the recommendation job, each a function from DataFrames to a DataFrame."""
