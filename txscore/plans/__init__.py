"""Predefined jobs that run on a data directory.

Every public function in these modules takes ``(spark, data_dir)``, has keyword options with
sensible defaults, and returns a DataFrame. Jobs that write output also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. Each job is also available as a command
of ``python -m txscore``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
