"""Batch jobs.

Each job has two functions: a transformation that takes DataFrames (or a warehouse), and a
``(spark, data_dir)`` entry point, named after the job, that runs it on a directory of Parquet tables.
"""
