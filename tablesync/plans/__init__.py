"""Batch jobs and reports, one package per domain.

Each package's modules operate on DataFrames and stores. Its ``queries`` module runs them against a
data directory, as functions of ``(spark, data_dir)``, and its ``sql`` module provides the
equivalent reference SQL that the tests compare against.
"""
