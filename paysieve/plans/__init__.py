"""Named queries. Each is a function of ``(spark, data_dir)`` that applies the library to the tables in a directory.

Where possible, a ``<name>.sql`` file next to the query's module provides a reference implementation in DuckDB SQL.
The tests compare the two results.
"""
