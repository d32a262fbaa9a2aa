"""Predefined jobs. Each takes ``(spark, data_dir)`` and returns a flat DataFrame.

``data_dir`` is either a directory of raw tables, from which the job derives its inputs, or the
output directory of a completed study, whose layers and tables are reused without recomputation.
Job outputs are written to a new directory under ``spark.checkpoint.dir``.
"""
