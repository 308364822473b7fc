"""Column functions built from native Spark expressions, for both batch and streaming DataFrames."""
