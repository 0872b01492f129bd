"""Queries over a data folder: each function takes (spark, data_dir) and returns a DataFrame.

A plan reads the tables it needs from ``data_dir`` and composes operators.
Where the result can be stated in SQL, the module keeps that SQL beside the
plan as a constant (DuckDB dialect over views named after the tables); the test
suite runs both and compares them.
"""
