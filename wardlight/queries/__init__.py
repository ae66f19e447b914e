"""Predefined queries over a folder of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Where plain SQL can express the result, a
DuckDB reference statement is defined next to the query, and the tests compare their outputs.
"""
