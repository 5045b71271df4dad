"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables described in ``inputs``. Queries that write output use a
new location under ``spark.checkpoint.dir``; the jobs in ``chopcast.plans`` and
``chopcast.streaming`` run the same logic against caller-supplied paths.

The ``*_sql`` modules reimplement queries in DuckDB SQL as an independent reference for the tests.
"""
