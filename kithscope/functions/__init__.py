"""Column expressions for delimited text and for time measured in ticks."""
