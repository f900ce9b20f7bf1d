"""Readers and writers for input tables, directories, export files, live servers and stored tables."""
