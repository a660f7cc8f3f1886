"""Predefined queries that run each job on a data folder with default settings.

Each query takes a SparkSession and a folder of Parquet tables and returns a DataFrame. Job output
is written to scratch space; to persist it, call the job directly or use the CLI.

Queries that can be expressed in plain SQL have an accompanying DuckDB SQL constant. That SQL is
the reference implementation, and the tests compare the query's results against it.
"""
