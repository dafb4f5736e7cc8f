"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` contains the input tables. Jobs that write take an ``output_dir`` and return the rows
read back from it; it defaults to a new directory under ``spark.checkpoint.dir``. Streaming jobs
process all available data and then stop. The ``sql`` directory contains DuckDB reference queries
for most jobs, which the tests compare results against.
"""
