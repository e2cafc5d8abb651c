"""Predefined queries: each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job use a new warehouse in the session's work directory and never write to the
input directory. Exact results are tested against the DuckDB reference queries in `sql/`.
"""
