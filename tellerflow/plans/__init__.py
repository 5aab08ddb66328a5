"""Batch jobs, with one package per domain.

Each package's modules operate on DataFrames, tables and folders supplied by the caller. Its
``queries`` module provides ``(spark, data_dir)`` entry points that run them on a data directory, and
its ``sql`` folder contains the equivalent DuckDB queries used by the tests.
"""
