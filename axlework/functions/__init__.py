"""Column expressions. All are row-wise and stateless, so they also work on streaming DataFrames."""
