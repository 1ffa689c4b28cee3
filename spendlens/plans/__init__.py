"""Batch jobs. Each takes a SparkSession and the directory of input tables and returns a DataFrame.

Jobs that write tables also take ``output_dir``. If it is omitted, they write to a new directory under
``spark.checkpoint.dir`` and log its path.
"""
