"""Batch jobs.

Each job is a function that takes a SparkSession and the input table directory and returns a
DataFrame. Jobs that write data also take an output directory. A module ``x_sql`` holds the DuckDB
SQL reference implementation of module ``x``, which the tests compare the job results against.
"""
