"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it new paths
in the shared scratch folder and return its output. The ``*_sql`` modules contain equivalent
DuckDB SQL, which the tests use as the reference implementation.
"""
