"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries that can be expressed in SQL have a reference implementation in DuckDB's dialect, kept as
simple as possible and stored in a constant named after the query with the suffix ``_SQL``. The
tests compare each query's result against its reference SQL.
"""
