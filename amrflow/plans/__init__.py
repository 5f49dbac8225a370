"""Bound queries: each public function takes ``(spark, data_root)`` and returns a DataFrame.

``data_root`` is a folder holding the study tables as ``<name>.parquet``.
Modules also hold, as top-level ``*_SQL`` constants, plain SQL statements
over the same tables (registered as views under their names) that state
what a query returns; the test suite runs them in DuckDB and compares.
"""
