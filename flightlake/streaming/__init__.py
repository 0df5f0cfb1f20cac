"""Structured Streaming jobs that keep warehouse tables up to date as input files arrive.

Rows can arrive days late and must not be dropped, so no job sets a watermark. Spark's state store is used only
for low-cardinality keys, such as airports and hours. State that grows with the data is stored in tables partitioned
by day, and each batch reads and overwrites only the affected partitions. All writes are idempotent, so a job
can be stopped at any point and restarted with the same ``warehouse_dir``.
"""
