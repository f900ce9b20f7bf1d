"""Verified backups of tables and databases, and replication of those backups."""
