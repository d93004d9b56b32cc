"""Batch jobs. Each takes a SparkSession and its inputs, and returns a DataFrame.

``inputs`` is a folder of ``<table>.parquet`` files, or a
:class:`~panelwise.sources.tables.Locations` that can also point to delivered text files. Jobs
that persist results take an ``output`` folder and write tables with fixed names inside it. If it
is omitted, they use a new folder under ``spark.checkpoint.dir``.

Each module has a matching ``<module>_sql`` with DuckDB reference queries used by the tests.
"""
