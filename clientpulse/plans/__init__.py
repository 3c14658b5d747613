"""End-to-end analyses composed from the operators. Each takes typed DataFrames and
parameters and returns a DataFrame; none collects rows to the driver."""
