"""Batch jobs that read inputs, compose operators, publish outputs and return the result.

A job is called as ``job(spark, source)``. ``source`` is a folder of Parquet tables or a
:class:`codeweft.Source`. Jobs that write also take ``output_root``; if it is omitted, they write
to a new folder under ``spark.checkpoint.dir``.

Each module has a companion ``*_sql.py`` with equivalent DuckDB reference queries for the tests.
"""
