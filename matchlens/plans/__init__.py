"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with an independent reference implementation in DuckDB SQL; the
tests check that both produce the same results.
"""
