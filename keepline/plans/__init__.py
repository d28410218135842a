"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

An ``.sql`` file next to a job holds its reference query in DuckDB SQL; the tests compare the two results.
"""
