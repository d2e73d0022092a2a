"""Queries and jobs over a folder of stored tables.

Each function here takes ``(spark, base_dir, ...)`` where ``base_dir`` holds the
tables as ``{name}.parquet``, wires the operators together with the documented
defaults and returns a lazy DataFrame (or, for jobs that write, the tables they
wrote, read back)."""
