"""Structured Streaming jobs that incrementally update tables as data arrives.

The jobs accept arbitrarily late data, so they use no watermark, and results are independent of
batching and arrival order. Functions taking `(spark, data_dir)` run a job over the data
available in that directory and return its output table.
"""
