"""Structured Streaming versions of the batch jobs.

These jobs accept arbitrarily late data, so a watermark could never evict any state. They
therefore keep their state in stored tables instead of the state store, and each micro-batch reads
and rewrites only the partitions it affects.
"""
