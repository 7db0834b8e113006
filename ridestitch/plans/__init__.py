"""Predefined queries over a data directory.

A query is a function that takes `(spark, data_dir)` and returns a DataFrame. Queries that write
tables use a new workspace under `spark.checkpoint.dir` and return the data read back from it.
"""
