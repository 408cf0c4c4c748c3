"""Predefined queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a full job write
its output to the shared scratch directory. If a query can be expressed in SQL, the sibling module
``NAME_sql`` holds the equivalent DuckDB statement, and the tests compare the two results.
"""
