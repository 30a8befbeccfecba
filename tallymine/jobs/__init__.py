"""End-to-end batch jobs that take DataFrames as input and write their results to an output directory."""
