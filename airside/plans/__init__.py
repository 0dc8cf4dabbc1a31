"""Built-in jobs. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new scratch directory.
"""
