"""Analysis operators. They take DataFrames and are independent of input and output paths."""
