"""End-to-end analyses: each takes a data folder (or DataFrames) and returns a result."""
