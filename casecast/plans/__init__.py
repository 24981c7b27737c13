"""Built-in analyses. Each takes a SparkSession and a data directory, and returns a DataFrame.

Analyses that write tables or models also accept an ``out_dir``, which defaults to a new scratch
directory.
"""
