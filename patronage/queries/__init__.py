"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Where the result can be expressed
in SQL, a matching ``<QUERY NAME>_SQL`` constant holds the DuckDB reference SQL that the tests compare it
against. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
