"""Batch jobs, with one package per pipeline stage from source files to indicators.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write tables
also take `warehouse_dir`, which defaults to a new warehouse in the cluster's shared directory.
"""
