"""Composed batch jobs and their ``(spark, data_dir)`` runners.

A runner reads the named tables under ``data_dir`` (``<name>.parquet``),
runs one job and returns its result as a DataFrame.  Jobs that write keep
their output in a fresh folder under the session's checkpoint folder and
return the output read back.
"""
