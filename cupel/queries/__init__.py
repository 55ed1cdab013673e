"""Predefined queries over a retail chain's feeds (see :mod:`cupel.sources.feeds`).

Each query takes a SparkSession and the feed directory, and returns a DataFrame. Queries that write
tables use a new directory under ``spark.checkpoint.dir``.

Where a query can be expressed in SQL, a constant next to it holds the equivalent DuckDB statement
over views named after the feeds. The tests check that both return the same result.
"""
