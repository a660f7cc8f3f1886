"""End-to-end batch jobs composed from the operators. They take DataFrames and output paths."""
