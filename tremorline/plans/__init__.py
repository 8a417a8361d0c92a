"""Batch jobs for the event pipeline, from feed ingestion to the dashboard.

Each job takes a `Warehouse` and is idempotent. Functions that take `(spark, data_dir)` run a job
against a working copy of a data directory and return its result.
"""
