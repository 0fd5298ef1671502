"""Batch jobs, with one package per subject area.

In each package, `queries` contains the entry points, which take a SparkSession and a data directory, and `sql`
defines their expected output in plain DuckDB SQL. The other modules operate on DataFrames and stores.
"""
