"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that write tables also take `warehouse_dir`. If it is omitted, the job performs a dry run in a
temporary directory.
"""
