"""Predefined queries that take ``(spark, data_dir)`` and read a directory of input tables.

A query that wraps a job runs it end to end in a new shared directory and returns the job's stored
output. Each query's ``*_SQL`` constant is a DuckDB reference implementation, written for clarity
rather than speed. The tests compare the two results.
"""
