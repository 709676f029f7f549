"""Predefined queries over a directory of tables. Each takes a SparkSession and that directory.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. Where a
query can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference
implementation, and the tests compare the two results.
"""
