"""Predefined queries, each a function that takes a SparkSession and a data directory and returns a DataFrame.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL, wherever the query can be expressed in SQL.
The tests use it as an independent reference implementation to validate the Spark results.
"""
