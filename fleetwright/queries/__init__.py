"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Additional arguments override the settings in ``defaults``. Queries that write results accept an
``output_dir``, which defaults to a new directory under the cluster's checkpoint directory. Each module has
a matching ``*_sql`` module with DuckDB SQL reference queries that the tests compare against.
"""
