"""Batch jobs. Each takes ``(spark, inputs)`` and keyword options, and returns its result as a DataFrame.

``inputs`` is a directory of Parquet tables or an ``Inputs`` object, which also holds the as-of time, table
location overrides and the model version. Jobs that write output take an ``output_dir``.
"""
