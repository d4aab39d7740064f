"""End-to-end jobs that run on a directory of Parquet tables.

Every job takes `(spark, data_dir)` and returns its main result as a DataFrame. Jobs that also write tables,
files, models or reports take `output_dir`; see `factorloom.sources.outputs.deliver`. Each module lists its jobs
in `__all__`, and its companion `_sql` module provides DuckDB reference queries for the tests.
"""
