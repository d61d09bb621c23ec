"""Predefined queries over the retail chain's tables, each a function of (spark, data_dir).

Queries that write tables also take an ``output_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``.
"""
