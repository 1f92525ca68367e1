"""Built-in reports over a data directory. Each report is a function taking ``(spark, data_dir)``.

See ``sources.datasets`` for the input tables. Reports that run a job write to a new scratch
directory and return the output read back from it.

A report's ``<NAME>_SQL`` constant is its reference implementation in DuckDB SQL. It is run only by
the tests, which check that both return the same rows.
"""
