"""Predefined queries. Each takes a SparkSession and a directory of tables and returns a DataFrame.

A query that wraps a job runs it with default settings in scratch space and returns the published
output. To persist the output, call the job in `slatecraft.plans` instead.

The `*_sql` modules provide equivalent DuckDB SQL, which the tests use as reference implementations.
"""
