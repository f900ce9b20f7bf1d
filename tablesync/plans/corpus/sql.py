"""DuckDB reference queries that produce expected results for the notebook and SQL file tests."""

# Groups: name and default of the SQL form, name and default of the shell form, bare name.
PLACEHOLDER = (
    r"/\*\$\{([A-Za-z0-9_:-]+)\}\*/([^\r\n]*?)/\*\*/"
    r"|<#\$\{([A-Za-z0-9_:-]+)\}#>([^\r\n]*?)<##>"
    r"|\$\{([A-Za-z0-9_:-]+)\}"
)


def placeholders_sql(rows: str, text: str) -> str:
    """Build a subquery that adds position, placeholder, name, form and default_text per match."""

    def group(index: int) -> str:
        return f"regexp_extract(placeholder, '{PLACEHOLDER}', {index})"

    return f"""(
    SELECT *, {group(1)} || {group(3)} || {group(5)} AS name,
           CASE WHEN {group(1)} <> '' THEN 'sql' WHEN {group(3)} <> '' THEN 'shell' ELSE 'bare' END
               AS form,
           if(form = 'bare', NULL, {group(2)} || {group(4)}) AS default_text
    FROM (SELECT * EXCLUDE (found), unnest(found) AS placeholder,
                 generate_subscripts(found, 1)::INT AS position
          FROM (SELECT *, regexp_extract_all({text}, '{PLACEHOLDER}') AS found FROM {rows})))"""


def table_references_sql(rows: str) -> str:
    """Build a subquery adding access, table_schema and table_name per table reference in source."""
    pattern = (
        r"(?i)\b(from|join|using|into|update|merge)[ \t\r\n]+\[([^\]]+)\]\.\[([^\]]+)\]"
    )
    return f"""(
    SELECT *, if(keyword IN ('from', 'join', 'using'), 'read', 'write') AS access
    FROM (SELECT *, lower(unnest(regexp_extract_all(source, '{pattern}', 1))) AS keyword,
                 lower(unnest(regexp_extract_all(source, '{pattern}', 2))) AS table_schema,
                 lower(unnest(regexp_extract_all(source, '{pattern}', 3))) AS table_name
          FROM {rows}))"""


def json_string(document: str, key: str) -> str:
    """Build a SQL expression for the JSON value at ``key``, or null if it is not a string."""
    return f"if(json_type({document}, '$.{key}') = 'VARCHAR', {document} ->> '$.{key}', NULL)"


_SETTINGS = ", ".join(
    f"{json_string('job', key)} AS {key}"
    for key in (
        "pattern",
        "connection",
        "executable",
        "arguments_expr",
        "working_directory",
    )
)

# Common table expressions for the files and their cells.
CELLS = rf"""
code_files AS (
    SELECT DISTINCT *, lower(path) LIKE '%.ipynb' AS is_notebook,
           regexp_extract(path, '([^\\]*)\.[^.\\]*$', 1) AS base_name
    FROM repo_files WHERE is_notebook OR lower(path) LIKE '%.sql'),
parsed_files AS MATERIALIZED (
    SELECT *, regexp_replace(contents, '^\x{{FEFF}}', '') AS text,
           NOT is_notebook AND regexp_matches(text, '^/\*\s*\{{') AS has_header,
           if(is_notebook, text, regexp_extract(text, '(?s)^/\*(\s*\{{.*?)\*/', 1)) AS json_text,
           if(json_valid(json_text), json_text, NULL)::JSON AS document,
           text IS NULL OR has_header AND document IS NULL
               OR is_notebook AND json_type(document, '$.cells') IS DISTINCT FROM 'ARRAY'
               AS malformed
    FROM code_files),
notebook_parts AS (
    SELECT repo_name, scanned_at, path, base_name, cell_index,
           {json_string("cell", "cell_type")} AS cell_type,
           CASE json_type(cell, '$.source') WHEN 'VARCHAR' THEN cell ->> '$.source'
                WHEN 'ARRAY' THEN coalesce(array_to_string(cell ->> '$.source[*]', ''), '')
                ELSE '' END AS source,
           cell -> '$.metadata.jobmeta' AS job
    FROM (SELECT *, unnest(cells) AS cell, generate_subscripts(cells, 1)::INT - 1 AS cell_index
          FROM (SELECT *, document -> '$.cells[*]' AS cells
                FROM parsed_files WHERE is_notebook AND NOT malformed))),
cell_parts AS (
    SELECT *, last_value(
        if(cell_type = 'markdown',
           regexp_extract_all(source, '(?m)^#{{1,6}} [^\S\n]*(.*?)[^\S\n]*$', 1)[-1], NULL)
        IGNORE NULLS) OVER (PARTITION BY repo_name, scanned_at, path ORDER BY cell_index) AS heading
    FROM notebook_parts
    UNION ALL
    SELECT repo_name, scanned_at, path, base_name, 0, 'code',
           trim(if(has_header, text[instr(text, '*/') + 2:], text), e' \t\r\n'),
           document -> '$.jobmeta', NULL
    FROM parsed_files WHERE NOT is_notebook AND NOT malformed),
repo_scans AS (
    SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY scanned_at DESC) AS age
    FROM (SELECT DISTINCT repo_name, scanned_at FROM repo_files)),
scanned_cells AS MATERIALIZED (
    SELECT repo_name, scanned_at, age, path, cell_index, cell_type, source, {_SETTINGS},
           if(cell_type = 'code',
              coalesce(nullif({json_string("job", "cell_name")}, ''), heading, base_name), NULL)
               AS cell_name
    FROM cell_parts JOIN repo_scans USING (repo_name, scanned_at)),
code_cells AS (FROM scanned_cells WHERE age = 1 AND cell_type = 'code')"""

FILE_ATTRIBUTES = rf"""WITH {CELLS}
SELECT repo_name, scanned_at, path, replace(path, 'C:\repos\', '') AS full_name, base_name,
       string_split(path, '.')[-1] AS extension, last_write_time, length, contents
FROM code_files"""

FILE_MERGE = f"""WITH {CELLS},
aged AS (FROM code_files JOIN repo_scans USING (repo_name, scanned_at))
SELECT repo_name, s.scanned_at, path,
       CASE WHEN older.length IS NULL THEN 'insert' WHEN newer.length IS NULL THEN 'delete'
            WHEN older.contents IS DISTINCT FROM newer.contents THEN 'update' END AS action
FROM (SELECT * REPLACE (age - 1 AS age) FROM aged) older
FULL JOIN aged newer USING (repo_name, path, age)
JOIN repo_scans s USING (repo_name, age) WHERE action IS NOT NULL"""

FILE_INGEST = rf"""WITH {CELLS}
SELECT repo_name, path, replace(path, 'C:\repos\', '') AS full_name,
       if(is_notebook, 'notebook', 'sql') AS kind, changed_at, malformed,
       count(cell_index) AS cell_count, count(*) FILTER (cell_type = 'code') AS code_cell_count
FROM parsed_files
JOIN (FROM repo_scans WHERE age = 1) USING (repo_name, scanned_at)
JOIN (SELECT repo_name, path, max(scanned_at) AS changed_at FROM ({FILE_MERGE}) GROUP BY ALL)
     USING (repo_name, path)
LEFT JOIN scanned_cells USING (repo_name, scanned_at, path) GROUP BY ALL"""


def _current_cells(condition: str) -> str:
    return f"""WITH {CELLS}
SELECT repo_name, path, cell_index, cell_type, cell_name, pattern, connection, source, malformed
FROM parsed_files JOIN (FROM repo_scans WHERE age = 1) USING (repo_name, scanned_at)
LEFT JOIN scanned_cells USING (repo_name, scanned_at, path)
WHERE {condition} AND (malformed OR cell_index IS NOT NULL)"""


NOTEBOOK_CELLS = _current_cells("is_notebook")

SQL_FILE_CELLS = _current_cells("NOT is_notebook")

CELL_METADATA_CHECK = f"""WITH {CELLS},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY repo_name, path, lower(cell_name)) AS namesakes
    FROM code_cells)
FROM (
    SELECT repo_name, path, cell_index,
           unnest([if(coalesce(pattern, '') = '', 'no_pattern', NULL),
                   if(pattern NOT IN ('', 'Execute SQL', 'Dataflow', 'PowerShell',
                                      'Execute Process'), 'unknown_pattern', NULL),
                   if(pattern IN ('Execute SQL', 'Dataflow') AND coalesce(connection, '') = '',
                      'no_connection', NULL),
                   if(pattern = 'Execute Process' AND coalesce(executable, '') = '',
                      'no_executable', NULL),
                   if(namesakes > 1, 'repeated_name', NULL)]) AS problem, cell_name
    FROM counted)
WHERE problem IS NOT NULL"""

_IS_SECRET = "regexp_matches(lower(name), 'password|pwd|secret|token')"

EXTRACT_PARAMETERS = f"""WITH {CELLS},
texts AS (
    SELECT *, unnest(['source', 'arguments_expr', 'working_directory']) AS field,
           unnest([source, arguments_expr, working_directory]) AS text
    FROM code_cells)
SELECT repo_name, path, cell_index, field, position, name, form,
       if(form <> 'bare' AND {_IS_SECRET}, '***', default_text) AS default_value,
       starts_with(name, 'sys:') AS is_system
FROM {placeholders_sql("texts", "text")}"""

PARAMETER_DEFAULT_CONFLICTS = f"""
SELECT repo_name, name, count(*) AS uses, count(DISTINCT path) AS files,
       count(DISTINCT default_value) AS distinct_defaults,
       first(default_value ORDER BY times DESC, default_value) AS usual_default,
       count(*) - max(times) AS deviating_uses
FROM (SELECT *, count(*) OVER (PARTITION BY repo_name, name, default_value) AS times
      FROM ({EXTRACT_PARAMETERS}) WHERE form <> 'bare')
GROUP BY repo_name, name HAVING distinct_defaults > 1"""

SECRET_DEFAULT_AUDIT = f"""WITH {CELLS}
SELECT repo_name, path, name, min(scanned_at) AS first_seen, max(scanned_at) AS last_seen,
       min(age) = 1 AS still_present
FROM {placeholders_sql("code_files", "contents")} JOIN repo_scans USING (repo_name, scanned_at)
WHERE {_IS_SECRET} AND trim(default_text, ' ''') <> '' GROUP BY ALL"""

CODE_TABLE_REFERENCES = f"""WITH {CELLS}
SELECT repo_name, path, cell_index, access, table_schema, table_name, count(*) AS mentions
FROM {table_references_sql("code_cells")} GROUP BY ALL"""

TABLE_LINEAGE_REACH = f"""WITH RECURSIVE named AS MATERIALIZED ({CODE_TABLE_REFERENCES}),
flows AS MATERIALIZED (
    SELECT DISTINCT repo_name, r.table_schema AS source_schema, r.table_name AS source_table,
           w.table_schema AS target_schema, w.table_name AS target_table
    FROM named r JOIN named w USING (repo_name, path, cell_index)
    WHERE r.access = 'read' AND w.access = 'write'),
reach(repo_name, source_schema, source_table, target_schema, target_table, hops)
USING KEY (repo_name, source_schema, source_table, target_schema, target_table) AS (
    SELECT *, 1 FROM flows
    UNION ALL
    SELECT DISTINCT * FROM (
        SELECT r.repo_name, r.source_schema, r.source_table, f.target_schema, f.target_table,
               hops + 1
        FROM reach r JOIN flows f
          ON (r.repo_name, r.target_schema, r.target_table)
           = (f.repo_name, f.source_schema, f.source_table))
    ANTI JOIN recurring.reach
         USING (repo_name, source_schema, source_table, target_schema, target_table))
FROM reach WHERE (source_schema, source_table) <> (target_schema, target_table)"""
