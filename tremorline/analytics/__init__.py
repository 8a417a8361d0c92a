"""Reports on the raw and stage tables.

Functions that take `(spark, data_dir)` read from a directory of tables, such as a warehouse.
"""
