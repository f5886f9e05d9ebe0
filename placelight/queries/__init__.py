"""Predefined queries, each taking a SparkSession and the directory of the source tables.

Queries that also write a table or model accept an optional ``output_dir``. If it is omitted, they
write to a temporary directory that exists for the lifetime of the application.
"""
