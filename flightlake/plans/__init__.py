"""Batch jobs, grouped by domain.

A job is a function ``(spark, data_dir, ...)`` that returns its result as a DataFrame. Jobs that write also take
``warehouse_dir``. The underlying transformations take and return DataFrames and can be used independently.
"""
