"""Predefined queries over a directory of Parquet tables.

Every public function in these modules takes ``(spark, data_dir)``, plus any optional arguments, and returns a
DataFrame. Where the result with default options can be expressed in SQL, a ``<NAME>_SQL`` constant next to the
function provides a DuckDB reference query, written for clarity rather than scale. Tests validate each query
against its reference.
"""
