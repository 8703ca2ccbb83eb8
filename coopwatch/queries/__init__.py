"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains one ``<table>.parquet`` per table in ``coopwatch.schema.TABLE_SCHEMAS`` and is
treated as read-only: queries that write data use a new scratch directory. The ``*_sql`` modules
provide equivalent single-node reference SQL (DuckDB dialect) for the tests.
"""
