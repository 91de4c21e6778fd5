"""Column expressions. All are native Spark expressions and also work on streaming DataFrames."""
