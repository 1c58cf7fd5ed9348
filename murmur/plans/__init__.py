"""Runnable jobs: each takes a SparkSession and a data folder and returns a DataFrame.

Reference SQL next to a job states its result over the same tables (as
DuckDB SQL); tests run both and compare.
"""
