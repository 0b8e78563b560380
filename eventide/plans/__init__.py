"""Jobs over the landed tables.  Each job takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet table per name, and returns a DataFrame.

Reference SQL constants (``*_SQL``) state what a job returns in DuckDB SQL over
the same tables registered as views; the test suite compares both.
"""
