"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The tables are described in :mod:`batchlens.sources.tables`. Queries that write their result also
take an ``output`` path, which defaults to a new path in shared storage.

Queries that can be expressed in SQL are followed by a ``..._SQL`` constant. This is a DuckDB
reference implementation, written independently of the Spark code, and the tests compare the two.
"""
