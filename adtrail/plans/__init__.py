"""Batch jobs. Each takes DataFrames or tables and has a ``(spark, data_dir)`` query that runs it on a data directory."""
