"""The catalog's results in plain SQL (DuckDB), for the tests to compare the jobs with.

Merges and histories are spelt out scan by scan with recursive queries: slow, but easy to check
against the rules and independent of how the jobs compute them.
"""

from tablesync.plans.projects.sql import CONNECTION_REGISTER

_DATABASE = "server_name, database_name"
_SCAN = f"{_DATABASE}, scanned_at"
_TABLE = f"{_DATABASE}, table_schema, table_name"
_COLUMN = f"{_TABLE}, column_name"
_COLUMN_VALUES = [
    "ordinal_position",
    "is_nullable",
    "data_type",
    "char_max_length",
    "primary_key",
]
_TABLE_VALUES = ["table_type", "has_identity", "has_primary_key"]


def _any_differs(
    old: str, new: str, fields: list[str], test: str = "IS DISTINCT FROM"
) -> str:
    return (
        "("
        + " OR ".join(f"{old}.{field} {test} {new}.{field}" for field in fields)
        + ")"
    )


def inventories(scans: str = "catalog_scans") -> str:
    """Common table expressions for the numbered scans, their valid rows and their inventories."""
    return f"""
scans AS (
    SELECT {_SCAN}, min(scan_id) AS scan_id,
           row_number() OVER (PARTITION BY {_DATABASE} ORDER BY scanned_at) AS n,
           row_number() OVER (PARTITION BY {_DATABASE} ORDER BY scanned_at DESC) AS age
    FROM {scans} GROUP BY {_SCAN}),
server_scans AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY scanned_at, scan_id) AS n,
           row_number() OVER (PARTITION BY server_name ORDER BY scanned_at DESC, scan_id DESC)
               AS age
    FROM {scans}),
valid_tables AS (
    SELECT DISTINCT * FROM catalog_tables JOIN scans USING ({_SCAN})
    WHERE table_schema IS NOT NULL),
valid_columns AS (
    SELECT DISTINCT * FROM catalog_columns JOIN scans USING ({_SCAN})
    WHERE table_schema IS NOT NULL AND column_name IS NOT NULL),
primary_keys AS (
    SELECT DISTINCT * FROM catalog_constraints JOIN scans USING ({_SCAN})
    WHERE table_schema IS NOT NULL AND lower(constraint_type) = 'primary key'),
key_members AS (
    SELECT DISTINCT {_SCAN}, table_schema, table_name, constraint_name, column_name
    FROM catalog_key_columns JOIN primary_keys USING ({_TABLE}, scanned_at, constraint_name)
    WHERE column_name IS NOT NULL),
listed_databases AS (
    SELECT scan_id, server_name, entry.name AS database_name,
           entry.create_date::DATE AS database_create_date,
           if(list_contains(tracked_database_ids, entry.database_id), 'Y', 'N')
               AS change_tracking_enabled, n, age
    FROM (SELECT *, unnest(server_databases) AS entry,
                 generate_subscripts(server_databases, 1) AS place FROM server_scans)
    WHERE entry.name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY scan_id, entry.name ORDER BY place) = 1),
listed_tables AS (
    SELECT {_SCAN}, table_schema, table_name, table_type,
           coalesce(i.flag, 'N') AS has_identity, coalesce(k.flag, 'N') AS has_primary_key, n, age
    FROM valid_tables
    LEFT JOIN (SELECT DISTINCT {_SCAN}, object_id, 'Y' AS flag FROM valid_columns
               WHERE is_identity) i USING ({_SCAN}, object_id)
    LEFT JOIN (SELECT DISTINCT {_TABLE}, scanned_at, 'Y' AS flag FROM primary_keys) k
         USING ({_TABLE}, scanned_at)
    WHERE table_type IN ('BASE TABLE', 'VIEW')),
listed_columns AS (
    SELECT {_SCAN}, table_schema, table_name, column_name, ordinal_position,
           is_nullable[:3] AS is_nullable, data_type, character_maximum_length AS char_max_length,
           coalesce(flag, 'N') AS primary_key, n, age
    FROM valid_columns
    LEFT JOIN (SELECT DISTINCT {_COLUMN}, scanned_at, 'Y' AS flag FROM key_members)
         USING ({_COLUMN}, scanned_at))"""


def _observations_sql(
    name: str, rows: str, key: str, values: list[str], scans: str, scope: str
) -> str:
    """Every key under every scan of its scope, with what the scan has ``seen`` of it, or null."""
    return f"""
{name} AS MATERIALIZED (
    SELECT {key}, n, age, scan_id, scanned_at, seen
    FROM (SELECT DISTINCT {key} FROM {rows})
    JOIN (SELECT {scope}, n, age, scan_id, scanned_at FROM {scans}) USING ({scope})
    LEFT JOIN (SELECT {key}, n, struct_pack({", ".join(values)}) AS seen FROM {rows})
         USING ({key}, n))"""


def _merge_steps_sql(name: str, sightings: str, key: str, is_update: str) -> str:
    """Every key after every scan: the values ``held`` and the ``action`` that the scan took."""
    return f"""
{name} AS (
    SELECT *, seen AS held, if(seen IS NULL, NULL, 'insert') AS action
    FROM {sightings} WHERE n = 1
    UNION ALL
    SELECT s.*, if(seen IS NULL OR held IS NULL OR {is_update}, seen, held),
           CASE WHEN held IS NULL AND seen IS NOT NULL THEN 'insert'
                WHEN held IS NOT NULL AND seen IS NULL THEN 'delete'
                WHEN {is_update} THEN 'update' END
    FROM {sightings} s JOIN (SELECT {key}, n + 1 AS n, held FROM {name}) USING ({key}, n))"""


def _history_sql(
    sightings: str, key: str, values: list[str], versioned: list[str]
) -> str:
    """``history_steps`` has every key after every scan, and ``versions`` the resulting rows."""
    return f"""
history_steps AS (
    SELECT *, if(seen IS NULL, NULL, 'inserted') AS action,
           if(seen IS NULL, 0, 1) AS version, scanned_at::DATE AS effective
    FROM {sightings} WHERE n = 1
    UNION ALL
    SELECT * EXCLUDE (version, effective), version + if(action IN ('inserted', 'versioned'), 1, 0),
           if(action IN ('inserted', 'versioned'), scanned_at::DATE, effective)
    FROM (
        SELECT s.*,
               CASE WHEN seen IS NULL THEN if(held IS NULL, NULL, 'expired')
                    WHEN held IS NULL THEN 'inserted'
                    WHEN {_any_differs("held", "seen", versioned)}
                         AND effective < scanned_at::DATE THEN 'versioned'
                    WHEN {_any_differs("held", "seen", values)} THEN 'overwritten' END AS action,
               version, effective
        FROM {sightings} s
        JOIN (SELECT {key}, n + 1 AS n, seen AS held, version, effective FROM history_steps)
             USING ({key}, n))),
versions AS (
    SELECT {key}, version, {", ".join(f"written.{value}" for value in values)},
           if(closed_on IS NULL, 'Y', 'N') AS row_is_current, effective AS row_effective_date,
           coalesce(closed_on, DATE '9999-12-31') AS row_expiration_date,
           effective AS row_insert_date, coalesce(closed_on, written_on) AS row_update_date
    FROM (SELECT {key}, version, effective, arg_max(seen, n) AS written,
                 max(scanned_at)::DATE AS written_on
          FROM history_steps WHERE action <> 'expired' GROUP BY ALL)
    LEFT JOIN (SELECT {key}, if(action = 'expired', version, version - 1) AS version,
                      scanned_at::DATE AS closed_on
               FROM history_steps WHERE action IN ('expired', 'versioned'))
         USING ({key}, version))"""


_WITH = f"WITH RECURSIVE {inventories()}"
_DATABASE_SIGHTINGS = _observations_sql(
    "database_sightings",
    "listed_databases",
    _DATABASE,
    ["database_create_date", "change_tracking_enabled", "scan_id"],
    "server_scans",
    "server_name",
)
_TABLE_SIGHTINGS = _observations_sql(
    "table_sightings", "listed_tables", _TABLE, _TABLE_VALUES, "scans", _DATABASE
)
_COLUMN_SIGHTINGS = _observations_sql(
    "column_sightings", "listed_columns", _COLUMN, _COLUMN_VALUES, "scans", _DATABASE
)
_DATABASE_STEPS = _merge_steps_sql(
    "database_steps", "database_sightings", _DATABASE, "false"
)
_TABLE_STEPS = _merge_steps_sql(
    "table_steps",
    "table_sightings",
    _TABLE,
    _any_differs("held", "seen", _TABLE_VALUES, "<>"),
)
_COLUMN_STEPS = _merge_steps_sql(
    "column_steps",
    "column_sightings",
    _COLUMN,
    _any_differs("held", "seen", _COLUMN_VALUES, "<>"),
)
_TABLE_HISTORY = f"""{_TABLE_SIGHTINGS},
{_history_sql("table_sightings", _TABLE, _TABLE_VALUES, ["table_type"])}"""
_COLUMN_HISTORY = f"""{_COLUMN_SIGHTINGS},
{_history_sql("column_sightings", _COLUMN, _COLUMN_VALUES, _COLUMN_VALUES[1:4])}"""

# Each column of two consecutive scans, under the newer scan's time.
_SCAN_PAIRS = f"""
scan_pairs AS (
    SELECT {_COLUMN}, scanned_at, older, newer
    FROM (SELECT {_COLUMN}, n + 1 AS n, v AS older FROM valid_columns v)
    FULL JOIN (SELECT {_COLUMN}, n, v AS newer FROM valid_columns v) USING ({_COLUMN}, n)
    JOIN scans USING ({_DATABASE}, n) WHERE n > 1)"""

DATABASE_INVENTORY = f"""{_WITH}
SELECT * EXCLUDE (n, age), 'Metadata Refresh' AS row_data_source FROM listed_databases"""

TABLE_INVENTORY = (
    f"{_WITH} SELECT * EXCLUDE (n, age), 'SQL' AS row_data_source FROM listed_tables"
)

COLUMN_INVENTORY = f"""{_WITH}
SELECT * EXCLUDE (n, age), 'SQL' AS row_data_source FROM listed_columns"""

IDENTITY_TABLES = f"""{_WITH}
SELECT {_SCAN}, t.table_schema, t.table_name, object_id, min(column_name) AS identity_column
FROM valid_tables t JOIN valid_columns USING ({_SCAN}, object_id) WHERE is_identity GROUP BY ALL"""

PRIMARY_KEY_COLUMNS = f"""{_WITH}
SELECT *, count(*) OVER (PARTITION BY {_TABLE}, scanned_at, constraint_name) AS key_width
FROM key_members"""

STAGING_RELOAD = f"""{_WITH},
latest AS (
    FROM catalog_scans
    QUALIFY row_number() OVER (PARTITION BY {_DATABASE} ORDER BY scanned_at DESC, scan_id DESC) = 1)
SELECT scan_id, 'dim_database' AS staging_table, count(n) AS row_count, 0::BIGINT AS leftover_rows
FROM latest LEFT JOIN listed_databases USING (scan_id) GROUP BY scan_id
UNION ALL
SELECT scan_id, 'dim_table', count(n), 0
FROM latest LEFT JOIN listed_tables USING ({_SCAN}) GROUP BY scan_id
UNION ALL
SELECT scan_id, 'dim_column', count(n), 0
FROM latest LEFT JOIN listed_columns USING ({_SCAN}) GROUP BY scan_id"""


def _validation_results_sql(table: str, lacks_a_name: str) -> str:
    return f"""
SELECT '{table}' AS source_table, {_DATABASE},
       CASE WHEN listed IS NULL THEN 'unlisted_scan' WHEN {lacks_a_name} THEN 'null_name'
            WHEN copy > 1 THEN 'repeat' WHEN known IS NULL THEN 'no_table' ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY r) AS copy FROM {table} r)
LEFT JOIN (SELECT DISTINCT {_SCAN}, true AS listed FROM catalog_scans) USING ({_SCAN})
LEFT JOIN (SELECT DISTINCT {_TABLE}, scanned_at, true AS known FROM catalog_tables)
     USING ({_TABLE}, scanned_at)
GROUP BY ALL"""


CATALOG_VALIDATION = " UNION ALL ".join(
    [
        _validation_results_sql("catalog_tables", "table_schema IS NULL"),
        _validation_results_sql(
            "catalog_columns", "table_schema IS NULL OR column_name IS NULL"
        ),
        _validation_results_sql("catalog_constraints", "table_schema IS NULL"),
        _validation_results_sql(
            "catalog_key_columns", "table_schema IS NULL OR column_name IS NULL"
        ),
    ]
)

SERVER_REGISTER = f"""{_WITH}
SELECT server_name, 'SQL Server' AS server_type, scan_id AS added_by_scan
FROM server_scans WHERE n = 1"""

DATABASE_SYNC = f"""{_WITH}, {_DATABASE_SIGHTINGS}, {_DATABASE_STEPS}
SELECT {_DATABASE}, held.database_create_date, held.change_tracking_enabled,
       'N' AS flag_1, 'N' AS flag_2, held.scan_id AS inserted_by_scan
FROM database_steps WHERE age = 1 AND held IS NOT NULL"""

DATABASE_FLAG_UPDATE = f"""{_WITH}, {_DATABASE_SIGHTINGS}, {_DATABASE_STEPS}
SELECT {_DATABASE},
       held.database_create_date AS old_create_date, seen.database_create_date AS new_create_date,
       held.change_tracking_enabled AS old_tracking, seen.change_tracking_enabled AS new_tracking
FROM database_steps
WHERE age = 1 AND (old_create_date IS DISTINCT FROM new_create_date OR old_tracking <> new_tracking)
"""

TABLE_MERGE = f"""{_WITH}, {_TABLE_SIGHTINGS}, {_TABLE_STEPS},
stamps AS (
    SELECT {_TABLE}, max(scanned_at) FILTER (action = 'insert') AS inserted_at,
           max(scanned_at) FILTER (action = 'update') AS last_update
    FROM table_steps GROUP BY ALL)
SELECT {_TABLE}, held.*, 'N' AS enable_change_tracking, inserted_at,
       if(last_update > inserted_at, last_update, NULL) AS updated_at
FROM table_steps JOIN stamps USING ({_TABLE}) WHERE age = 1 AND held IS NOT NULL"""

COLUMN_MERGE = f"""{_WITH}, {_COLUMN_SIGHTINGS}, {_COLUMN_STEPS}
SELECT {_COLUMN}, held.* FROM column_steps WHERE age = 1 AND held IS NOT NULL"""

REFRESH_ROW_COUNTS = f"""{_WITH}, {_DATABASE_SIGHTINGS}, {_DATABASE_STEPS},
{_TABLE_SIGHTINGS}, {_TABLE_STEPS}, {_COLUMN_SIGHTINGS}, {_COLUMN_STEPS},
actions AS (
    SELECT scan_id, if(n = 1, 'server insert', NULL) AS action FROM server_scans
    UNION ALL SELECT scan_id, 'database ' || action FROM database_steps
    UNION ALL SELECT scan_id, 'table ' || action FROM table_steps
    UNION ALL SELECT scan_id, 'column ' || action FROM column_steps)
SELECT scan_id, count(*) FILTER (action = 'server insert') AS servers_inserted,
       count(*) FILTER (action = 'database insert') AS databases_inserted,
       count(*) FILTER (action = 'database delete') AS databases_deleted,
       count(*) FILTER (action = 'table insert') AS tables_inserted,
       count(*) FILTER (action = 'table update') AS tables_updated,
       count(*) FILTER (action = 'table delete') AS tables_deleted,
       count(*) FILTER (action = 'column insert') AS columns_inserted,
       count(*) FILTER (action = 'column update') AS columns_updated,
       count(*) FILTER (action = 'column delete') AS columns_deleted
FROM actions GROUP BY scan_id"""

_CHANGED_NAMES = ", ".join(
    f"if(older.{name} IS DISTINCT FROM newer.{name}, '{name}', NULL)"
    for name in _COLUMN_VALUES
)


def _column_diff_sql(older: str, newer: str) -> str:
    """The inserts, updates and deletes between two lists of columns."""
    return f"""
SELECT {_COLUMN},
       CASE WHEN older IS NULL THEN 'insert' WHEN newer IS NULL THEN 'delete' ELSE 'update' END
           AS action,
       if(action = 'update', concat_ws(',', {_CHANGED_NAMES}), NULL) AS changed_columns,
       if(action = 'update', {_any_differs("older", "newer", _COLUMN_VALUES, "<>")} IS NOT TRUE,
          NULL) AS null_only
FROM (SELECT {_COLUMN}, c AS older FROM ({older}) c)
FULL JOIN (SELECT {_COLUMN}, c AS newer FROM ({newer}) c) USING ({_COLUMN})
WHERE {_any_differs("older", "newer", _COLUMN_VALUES)}"""


COLUMN_MERGE_PREVIEW = _WITH + _column_diff_sql(
    "FROM listed_columns WHERE age = 2", "FROM listed_columns WHERE age = 1"
)

# The connected databases' live views, under the names of the raw catalog tables.
_LIVE = f"""WITH
outcomes AS MATERIALIZED (
    SELECT host_name, coalesce(friendly_name, host_name) AS server_name,
           coalesce(listed, typed) AS database_name, TIMESTAMP '2024-04-01' AS scanned_at,
           CASE WHEN friendly_name IS NULL THEN 'unknown_host'
                WHEN state IS DISTINCT FROM 'online' THEN coalesce(state, 'unknown_state')
                WHEN listed IS NULL THEN 'unknown_database' END AS error,
           databases, tracked_database_ids, schemas
    FROM (SELECT *, [d.database_name FOR d IN databases IF lower(d.database_name) = lower(typed)]
                        AS spellings,
                 if(list_contains(spellings, typed), typed, list_min(spellings)) AS listed
          FROM (SELECT lower(server_name) AS host_name, database_name AS typed
                FROM ({CONNECTION_REGISTER}) WHERE host_name || typed IS NOT NULL)
          LEFT JOIN live_servers USING (host_name))
    QUALIFY row_number() OVER (PARTITION BY {_DATABASE} ORDER BY error NULLS FIRST, host_name) = 1),
catalog_scans AS MATERIALIZED (
    SELECT *, row_number() OVER () AS scan_id,
           [struct_insert(d, name := d.database_name) FOR d IN databases] AS server_databases
    FROM outcomes WHERE error IS NULL),
catalog_tables AS (
    SELECT {_SCAN}, table_schema, table_name, table_type, 0 AS object_id, table_columns,
           constraints, constraint_columns
    FROM live_tables JOIN catalog_scans USING (host_name, database_name)),
catalog_columns AS (
    SELECT {_TABLE}, scanned_at, unnest(table_columns, max_depth := 2), object_id,
           false AS is_identity
    FROM catalog_tables),
catalog_constraints AS (
    SELECT {_TABLE}, scanned_at, unnest(constraints, max_depth := 2) FROM catalog_tables),
catalog_key_columns AS (
    SELECT {_TABLE}, scanned_at, unnest(constraint_columns, max_depth := 2) FROM catalog_tables),
{inventories()}"""

CATALOG_LIVE_READ = f"""{_LIVE}
SELECT host_name, {_DATABASE}, error, coalesce(d.staged, 0) AS dim_database_rows,
       coalesce(t.staged, 0) AS dim_table_rows, coalesce(c.staged, 0) AS dim_column_rows
FROM outcomes LEFT JOIN scans USING ({_DATABASE})
LEFT JOIN (SELECT scan_id, count(*) AS staged FROM listed_databases GROUP BY ALL) d USING (scan_id)
LEFT JOIN (SELECT {_DATABASE}, count(*) AS staged FROM listed_tables GROUP BY ALL) t
     USING ({_DATABASE})
LEFT JOIN (SELECT {_DATABASE}, count(*) AS staged FROM listed_columns GROUP BY ALL) c
     USING ({_DATABASE})"""

LIVE_COLUMN_DRIFT = f"""WITH
live_scans AS ({_LIVE} FROM scans),
live_columns AS ({_LIVE} FROM listed_columns),
last_columns AS ({_WITH} FROM listed_columns SEMI JOIN live_scans USING ({_DATABASE}) WHERE age = 1)
{_column_diff_sql("FROM last_columns", "FROM live_columns")}"""

COLUMN_CHANGE_COUNTS = f"""
SELECT {_DATABASE}, count(*) FILTER (action = 'insert') AS inserted,
       count(*) FILTER (action = 'update') AS updated,
       count(*) FILTER (action = 'delete') AS deleted
FROM ({COLUMN_MERGE_PREVIEW}) GROUP BY ALL"""

STALE_COLUMN_VALUES = f"""{_WITH}, {_COLUMN_SIGHTINGS}, {_COLUMN_STEPS}
SELECT {_COLUMN}, concat_ws(',', {_CHANGED_NAMES}) AS changed_columns
FROM (SELECT *, held AS older, seen AS newer FROM column_steps WHERE age = 1)
WHERE changed_columns <> ''"""

SCAN_COVERAGE = f"""
WITH {inventories("(FROM catalog_scans WHERE scanned_at < TIMESTAMP '2024-04-01')")}
SELECT {_DATABASE}, max(scanned_at) AS last_scanned_at,
       CASE WHEN last_scanned_at >= TIMESTAMP '2024-03-18' THEN 'recent'
            WHEN last_scanned_at IS NULL THEN 'never_scanned' ELSE 'overdue' END AS status
FROM (FROM listed_databases WHERE age = 1) LEFT JOIN scans USING ({_DATABASE}) GROUP BY 1, 2"""

COLUMN_MERGE_IGNORING_CASE = f"""{_WITH}
SELECT {_DATABASE}, rtrim(lower(c.table_schema), ' ') AS table_schema,
       rtrim(lower(c.table_name), ' ') AS table_name,
       rtrim(lower(c.column_name), ' ') AS column_name,
       count(*) FILTER (age = 2) AS target_rows, count(*) FILTER (age = 1) AS source_rows,
       CASE WHEN target_rows > 1 OR source_rows > 1 THEN 'conflict'
            WHEN target_rows = 0 THEN 'insert' WHEN source_rows = 0 THEN 'delete'
            WHEN count(DISTINCT struct_pack({", ".join(_COLUMN_VALUES)})) > 1 THEN 'update'
            ELSE 'unchanged' END AS action
FROM listed_columns c WHERE age <= 2 GROUP BY 1, 2, 3, 4, 5"""

DROPPED_DATABASE_PURGE = f"""{_WITH}
SELECT {_DATABASE}, d.n IS NULL AS dropped,
       count(column_name) FILTER (d.n IS NULL) AS deleted_rows,
       count(column_name) FILTER (d.n IS NOT NULL) AS kept_rows
FROM (FROM scans WHERE age = 1)
LEFT JOIN (FROM listed_databases WHERE age = 1) d USING ({_DATABASE})
LEFT JOIN (FROM valid_columns WHERE age = 1) USING ({_DATABASE}) GROUP BY ALL"""

# The two histories without their surrogate keys, which only have to be unique.
TABLE_VERSIONS = f"{_WITH}, {_TABLE_HISTORY} FROM versions"
COLUMN_VERSIONS = f"{_WITH}, {_COLUMN_HISTORY} FROM versions"

COLUMN_HISTORY_INCREMENT = f"""{_WITH}, {_COLUMN_HISTORY}
SELECT {_COLUMN}, action, scanned_at::DATE AS change_date, count(*) AS versions
FROM history_steps JOIN versions USING ({_COLUMN}) WHERE age = 1 AND action IS NOT NULL
GROUP BY ALL"""

COLUMNS_AS_OF = f"""{_WITH}, {_COLUMN_HISTORY}
SELECT as_of_date, {_COLUMN}, is_nullable, data_type, char_max_length, row_effective_date
FROM versions
JOIN (VALUES (DATE '2024-01-31'), (DATE '2024-02-29'), (DATE '2024-03-31')) dates(as_of_date)
  ON row_effective_date <= as_of_date AND as_of_date < row_expiration_date"""

_HAS_NEWER_ARRIVAL = """EXISTS (
    FROM catalog_scans o
    WHERE o.server_name = s.server_name AND o.database_name = s.database_name
      AND o.scanned_at > s.scanned_at AND o.received_at < s.received_at)"""
_SHOWN_VERSION = "table_type, row_effective_date, row_expiration_date"
LATE_SCAN_BACKFILL = f"""
SELECT {_TABLE}, version, {_SHOWN_VERSION}, found IS NOT NULL AS was_stored
FROM ({TABLE_VERSIONS})
SEMI JOIN (FROM catalog_scans s WHERE {_HAS_NEWER_ARRIVAL}) USING ({_DATABASE})
LEFT JOIN (
    WITH RECURSIVE {inventories(f"(FROM catalog_scans s WHERE NOT {_HAS_NEWER_ARRIVAL})")},
    {_TABLE_HISTORY}
    SELECT DISTINCT {_TABLE}, {_SHOWN_VERSION}, true AS found FROM versions
) USING ({_TABLE}, {_SHOWN_VERSION})"""

METADATA_REFRESH = f"""
SELECT {_DATABASE}, bool_or(kind = 'database') AS listed,
       count(*) FILTER (kind = 'table') AS table_rows,
       count(*) FILTER (kind = 'column') AS column_rows,
       count(*) FILTER (kind LIKE 'table version%') AS table_versions,
       count(*) FILTER (kind LIKE 'column version%') AS column_versions,
       count(*) FILTER (kind = 'table version N') AS closed_table_versions,
       count(*) FILTER (kind = 'column version N') AS closed_column_versions
FROM (
    SELECT {_DATABASE}, 'scan' AS kind FROM catalog_scans
    UNION ALL SELECT {_DATABASE}, 'database' FROM ({DATABASE_SYNC})
    UNION ALL SELECT {_DATABASE}, 'table' FROM ({TABLE_MERGE})
    UNION ALL SELECT {_DATABASE}, 'column' FROM ({COLUMN_MERGE})
    UNION ALL SELECT {_DATABASE}, 'table version ' || row_is_current FROM ({TABLE_VERSIONS})
    UNION ALL SELECT {_DATABASE}, 'column version ' || row_is_current FROM ({COLUMN_VERSIONS}))
GROUP BY {_DATABASE} HAVING bool_or(kind = 'scan')"""

METADATA_REFRESH_RESUME = f"""
SELECT {_COLUMN}, c.primary_key IS NOT NULL AS in_current, count(*) AS versions,
       count(*) FILTER (row_is_current = 'Y') AS open_versions,
       min(row_effective_date) AS first_effective_date, max(row_update_date) AS last_update_date
FROM ({COLUMN_VERSIONS}) LEFT JOIN ({COLUMN_MERGE}) c USING ({_COLUMN}) GROUP BY ALL"""

METADATA_REFRESH_ONE_DATABASE = f"""{_WITH},
{_TABLE_SIGHTINGS}, {_TABLE_STEPS}, {_COLUMN_SIGHTINGS}, {_COLUMN_STEPS},
applied AS (
    FROM scans WHERE server_name = 'hub-erp-prod' AND database_name = 'erp_core' AND age = 1),
stored AS (
    SELECT scan_id FROM server_scans ANTI JOIN applied USING ({_SCAN})
    WHERE server_name = 'hub-erp-prod' ORDER BY n DESC LIMIT 1)
SELECT 'server' AS step, count(*) AS row_count FROM applied WHERE NOT EXISTS (FROM stored)
UNION ALL
SELECT 'databases', count(*) FROM (
    SELECT database_name FROM listed_databases SEMI JOIN applied USING (scan_id)
    EXCEPT SELECT database_name FROM listed_databases SEMI JOIN stored USING (scan_id))
UNION ALL SELECT 'table_merge', count(action) FROM table_steps SEMI JOIN applied USING (scan_id)
UNION ALL SELECT 'column_merge', count(action) FROM column_steps SEMI JOIN applied USING (scan_id)
UNION ALL SELECT 'table_expiry', count(*) FILTER (action = 'delete')
          FROM table_steps SEMI JOIN applied USING (scan_id)
UNION ALL SELECT 'column_expiry', count(*) FILTER (action = 'delete')
          FROM column_steps SEMI JOIN applied USING (scan_id)"""

EXPIRE_DROPPED_COLUMNS = f"""{_WITH}
SELECT {_COLUMN}, if(min(age) = 1, 'Y', 'N') AS row_is_current,
       min(scanned_at)::DATE AS row_effective_date,
       if(min(age) = 1, DATE '9999-12-31', DATE '2024-04-01') AS row_expiration_date,
       if(min(age) = 1, min(scanned_at)::DATE, DATE '2024-04-01') AS row_update_date
FROM valid_columns GROUP BY {_COLUMN}"""

SURROGATE_KEY_ASSIGNMENT = f"""{_WITH}
SELECT *, row_number() OVER (ORDER BY first_load_date, {_COLUMN}) AS column_sk
FROM (SELECT {_COLUMN}, min(scanned_at)::DATE AS first_load_date FROM valid_columns GROUP BY ALL)"""

_DEFINITION = ["is_nullable", "data_type", "character_maximum_length"]
SCHEMA_DRIFT_WEEKLY = f"""{_WITH}, {_SCAN_PAIRS},
changes AS (
    SELECT *, CASE WHEN older IS NULL THEN 'added' WHEN newer IS NULL THEN 'dropped'
                   WHEN {_any_differs("older", "newer", _DEFINITION)} THEN 'redefined' END AS kind
    FROM scan_pairs WHERE kind IS NOT NULL)
SELECT server_name, date_trunc('week', scanned_at)::DATE AS week_start,
       count(DISTINCT scan_id) AS scans, count(*) FILTER (kind = 'added') AS added,
       count(*) FILTER (kind = 'dropped') AS dropped,
       count(*) FILTER (kind = 'redefined') AS redefined,
       count(DISTINCT ({_TABLE})) FILTER (kind IS NOT NULL) AS tables_touched
FROM scans LEFT JOIN changes USING ({_SCAN}) WHERE n > 1 GROUP BY ALL"""

BREAKING_CHANGES = f"""{_WITH}, {_SCAN_PAIRS}
SELECT {_COLUMN}, scanned_at, if(remains, 'column_dropped', 'table_dropped') AS kind,
       NULL::VARCHAR AS old_value, NULL::VARCHAR AS new_value
FROM (SELECT *, bool_or(newer IS NOT NULL) OVER (PARTITION BY {_TABLE}, scanned_at) AS remains
      FROM scan_pairs)
WHERE newer IS NULL
UNION ALL
SELECT {_COLUMN}, scanned_at, 'type_changed', older.data_type, newer.data_type
FROM scan_pairs WHERE older.data_type <> newer.data_type
UNION ALL
SELECT {_COLUMN}, scanned_at, 'shortened', was::VARCHAR, now::VARCHAR
FROM (SELECT *, older.character_maximum_length AS was, newer.character_maximum_length AS now
      FROM scan_pairs)
WHERE if(now = -1, 1e18, now) < if(was = -1, 1e18, was)
UNION ALL
SELECT {_COLUMN}, scanned_at, 'made_required', older.is_nullable, newer.is_nullable
FROM scan_pairs WHERE older.is_nullable LIKE 'YES%' AND newer.is_nullable = 'NO'"""

COLUMN_RENAME_CANDIDATES = f"""{_WITH}, {_SCAN_PAIRS}
SELECT {_TABLE}, scanned_at, d.column_name AS old_name, a.column_name AS new_name,
       d.older.ordinal_position,
       rtrim(lower(old_name), ' ') = rtrim(lower(new_name), ' ') AS respelt
FROM scan_pairs d JOIN scan_pairs a USING ({_TABLE}, scanned_at)
WHERE d.newer IS NULL AND a.older IS NULL
  AND d.older.ordinal_position = a.newer.ordinal_position AND d.older.data_type = a.newer.data_type
  AND d.older.character_maximum_length IS NOT DISTINCT FROM a.newer.character_maximum_length"""

ENVIRONMENT_COMPARE = f"""{_WITH}
SELECT database_name, table_schema, table_name, column_name, servers,
       list(server_name ORDER BY server_name) AS present_on,
       count(DISTINCT struct_pack({", ".join(_DEFINITION)})) AS definitions
FROM valid_columns
JOIN (SELECT database_name, count(DISTINCT server_name) AS servers FROM scans GROUP BY ALL)
     USING (database_name)
WHERE age = 1 AND servers > 1 GROUP BY ALL HAVING count(*) < servers OR definitions > 1"""

CATALOG_ROLLUP = f"""{_WITH}
SELECT CASE WHEN server_name IS NULL THEN 'all' WHEN database_name IS NULL THEN 'server'
            WHEN table_schema IS NULL THEN 'database' ELSE 'schema' END AS level,
       {_DATABASE}, table_schema, count(*) FILTER (table_type = 'BASE TABLE') AS base_tables,
       count(*) FILTER (table_type = 'VIEW') AS views,
       count(*) FILTER (table_type = 'BASE TABLE' AND has_primary_key = 'N') AS without_primary_key,
       count(*) FILTER (table_type = 'BASE TABLE' AND has_identity = 'Y') AS with_identity,
       coalesce(sum(width), 0)::BIGINT AS total_columns, coalesce(max(width), 0) AS widest
FROM listed_tables
LEFT JOIN (SELECT {_TABLE}, n, count(*) AS width FROM valid_columns GROUP BY ALL)
     USING ({_TABLE}, n)
WHERE age = 1 GROUP BY ROLLUP ({_DATABASE}, table_schema)"""

_NAME_LIST = (
    "string_agg(column_name, ',' ORDER BY ordinal_position NULLS LAST, column_name)"
)
TABLE_DEFINITIONS = f"""{_WITH}
SELECT {_TABLE}, count(*) AS column_count, {_NAME_LIST} AS column_list,
       {_NAME_LIST} FILTER (primary_key = 'Y') AS key_list,
       {_NAME_LIST} FILTER (primary_key = 'N') AS attribute_list
FROM listed_columns WHERE age = 1 GROUP BY ALL"""

SIMILAR_TABLES = f"""{_WITH},
sets AS (
    SELECT {_TABLE}, list(DISTINCT lower(column_name)) AS names
    FROM valid_columns WHERE age = 1 GROUP BY ALL HAVING len(names) >= 6)
SELECT {_DATABASE}, a.table_schema AS schema_a, a.table_name AS table_a,
       b.table_schema AS schema_b, b.table_name AS table_b,
       len(list_intersect(a.names, b.names)) / len(list_distinct(a.names || b.names)) AS similarity
FROM sets a JOIN sets b USING ({_DATABASE})
WHERE (schema_a, table_a) < (schema_b, table_b) AND similarity >= 0.8"""

EXACT_CATALOG_SIZE = f"""
SELECT server_name, count(DISTINCT ({_TABLE})) AS table_keys,
       count(DISTINCT ({_COLUMN})) AS column_keys, count(DISTINCT column_name) AS column_names
FROM catalog_columns WHERE table_schema IS NOT NULL AND column_name IS NOT NULL
GROUP BY ROLLUP (server_name)"""

CREATE_COLUMN_DIMENSION = f"""{_WITH}
SELECT (row_number() OVER (ORDER BY {_SCAN}, c.table_schema, c.table_name, c.column_name))
           ::DECIMAL(38, 0) AS column_sk,
       database_name[:255] AS table_catalog, table_schema[:255] AS table_schema,
       table_name[:255] AS table_name, column_name[:255] AS column_name,
       ordinal_position::DECIMAL(38, 0) AS ordinal_position, is_nullable,
       data_type[:255] AS data_type, char_max_length::DECIMAL(38, 0) AS character_maximum_length,
       primary_key, 'SQL' AS row_data_source, 'Y' AS row_is_current,
       scanned_at::DATE AS row_effective_date, DATE '9999-12-31' AS row_expiration_date,
       scanned_at::DATE AS row_insert_date, scanned_at::DATE AS row_update_date
FROM listed_columns c WHERE age = 1"""

# What the type suggestions have to beat: the commonest type among names with the same ending.
TYPES_BY_NAME_ENDING = f"""{_WITH},
earliest AS (
    SELECT *, string_split(lower(column_name), '_')[-1] AS ending,
           scanned_at < TIMESTAMP '2024-02-15' AS is_training
    FROM valid_columns
    QUALIFY row_number() OVER (PARTITION BY {_COLUMN} ORDER BY n) = 1 AND data_type IS NOT NULL),
commonest AS (
    SELECT ending, data_type AS usual FROM earliest WHERE is_training
    GROUP BY GROUPING SETS ((ending, data_type), (data_type))
    QUALIFY row_number() OVER (PARTITION BY ending ORDER BY count(*) DESC, data_type) = 1)
SELECT {_COLUMN}, data_type,
       coalesce(usual, (SELECT usual FROM commonest WHERE ending IS NULL)) AS suggested_type
FROM earliest LEFT JOIN commonest USING (ending) WHERE NOT is_training"""
