"""Batch jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that write tables also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``sql`` directory contains DuckDB SQL reference implementations of most
jobs, which the tests use to verify the results.
"""
