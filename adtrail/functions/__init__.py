"""Column expressions composed of Spark built-in functions. All support both batch and streaming DataFrames."""
