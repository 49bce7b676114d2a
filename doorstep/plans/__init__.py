"""Batch jobs. Each takes a SparkSession and the crawl data directory, and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning with the same ``output_dir`` updates its tables, and writes
files and models to a new numbered directory alongside the earlier ones.
"""
