"""Batch jobs. Each ``*_job`` function takes ``(spark, tables_dir)`` and returns a DataFrame."""
