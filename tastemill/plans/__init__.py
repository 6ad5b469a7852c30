"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write data take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. "The stored model" refers to the model shipped with the data, unless
``model_dir`` points to the output of a job that saved one.

The ``sql`` directory contains reference implementations in plain DuckDB SQL for the tests.
"""
