"""Reference SQL (DuckDB) that defines the expected backup results for the tests."""

DATABASE_SIZES = r"""
WITH latest AS (
    SELECT DISTINCT ON (server_name) * FROM catalog_scans ORDER BY scanned_at DESC, scan_id DESC),
listed AS (
    SELECT DISTINCT server_name, unnest([d.name FOR d IN server_databases]) AS database_name
    FROM latest)
SELECT server_name, database_name, server_name || '\' || database_name || '.BAK' AS backup_name,
       count(table_name) AS row_count, count(table_name) AS copy_row_count, true AS copy_matches
FROM listed LEFT JOIN catalog_columns USING (server_name, database_name)
WHERE lower(database_name) <> 'tempdb' GROUP BY ALL"""

TABLE_SIZES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{table}.BAK' AS backup_name, count(*) AS row_count,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE {table})) AS column_names,
       (SELECT list_sum([*COLUMNS(*)])::BIGINT
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})) AS null_values
FROM {table}""" for table in ("customer", "supplier", "part", "orders", "lineitem"))

BACKUP_INTERRUPTED_RESTORE = """
SELECT 'after_stop' AS stage, * FROM repo_files WHERE scanned_at < TIMESTAMP '2024-03-01'
UNION ALL SELECT 'after_restart', * FROM repo_files"""
