"""Named queries over a data directory. Each is a function that takes ``(spark, data_dir)``.

Queries that write files use a scratch directory that exists for the lifetime of the application;
the underlying jobs accept any output location. Each module has a companion ``<module>_sql`` with
equivalent DuckDB SQL where possible, and the tests compare the results of the two.
"""
