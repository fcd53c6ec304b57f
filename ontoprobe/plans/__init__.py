"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Where a query can be expressed in plain SQL, a ``*_SQL`` constant next to the function holds the DuckDB
equivalent, which runs on views named after the tables. The tests compare the two results.
"""
