"""Column expressions. They use only built-in Spark functions, so they work on batch and streaming DataFrames."""
