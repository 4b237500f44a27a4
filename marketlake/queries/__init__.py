"""Predefined queries over a dataset directory, each a function of ``(spark, data_dir)``.

Queries that write data each use a separate lake in the cluster's shared scratch space.
"""
