"""Predefined queries: each takes a SparkSession and a data directory, and returns a DataFrame.

A query whose job publishes files writes them to a scratch directory on shared storage and
returns the job's main result. To keep the files, call the job with your own output directory.

Each query module has a matching ``*_sql`` module with DuckDB reference implementations, written
for clarity rather than scale. The tests compare the two.
"""
