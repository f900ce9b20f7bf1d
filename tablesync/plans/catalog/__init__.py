"""Refresh, history and reports for the catalog of servers, databases, tables and columns."""
