"""Predefined reports over a directory of Parquet tables.

Every report is a function of ``(spark, sf_dir)``. Where a report can be expressed in SQL, the matching ``*_sql``
module provides a DuckDB reference query, and the tests compare the two results.
"""
