"""Predefined queries over a directory of exported tables. Each is a function of `(spark, data_dir)`.

Reports read the tables directly. Jobs that modify a store run against a sandbox store in the shared
directory and return its resulting data; the exported tables are never modified. Queries that can be
expressed in SQL have an equivalent DuckDB statement defined alongside them, and the tests compare the two.
"""
