"""Spark jobs that keep large tables in sync with their sources.

``functions`` contains column expressions, ``operators`` schema-agnostic DataFrame transformations,
``sources`` readers and writers, ``plans`` batch jobs and reports, and ``streaming`` their
streaming equivalents.
"""

__version__ = "0.1.0"
