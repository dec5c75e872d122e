"""Batch jobs that publish, export, load and merge data.

Each job takes DataFrames and an output location, and is idempotent.
Its `run_` entry point reads the input tables from a directory and returns the data the job wrote. If no
`output_dir` is given, it writes to a new directory under `spark.checkpoint.dir`.
"""
