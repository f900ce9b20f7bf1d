"""DuckDB reference SQL for the project queries, used to compute expected results in tests."""

from tablesync.plans.corpus.sql import (
    CELLS,
    EXTRACT_PARAMETERS,
    PLACEHOLDER,
    placeholders_sql,
    table_references_sql,
)

_PROJECT = "site_id, project_name"
_OBJECT = "site_id, object_type, object_name"
_PROCESS_SETTINGS = ("executable", "working_directory", "arguments_expr")
_SETTINGS = ", ".join(_PROCESS_SETTINGS)


def _path_matches(path: str, typed: str) -> str:
    expected_path = rf"replace(lower('C:\repos\' || {typed}), '/', '\')"
    return rf"replace(lower({path}), '/', '\') IN ({expected_path}, {expected_path} || '.ipynb')"


def _resolved_steps_sql(age: int) -> str:
    """Build a subquery resolving manifest rows to code cells from scans of the given age."""
    fields = ", ".join(
        f"if(status = 'resolved', any_value(c.{name}), NULL) AS {name}"
        for name in (
            "path",
            "cell_index",
            "pattern",
            "connection",
            "source",
            *_PROCESS_SETTINGS,
        )
    )
    return f"""(
    SELECT m.*, CASE count(c.path) WHEN 0 THEN 'missing' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
               AS status,
           {fields}, any_value(c.cell_name) AS package_name
    FROM steps m LEFT JOIN (FROM scanned_cells WHERE age = {age} AND cell_type = 'code') c
      ON lower(c.cell_name) = lower(m.cell_name) AND {_path_matches("c.path", "m.full_name")}
    GROUP BY m.site_id, m.project_name, m.step_number, m.full_name, m.cell_name, m.sequence_number,
             m.parallel_executions)"""


def listed_projects(rule: str, qualifier: str) -> str:
    """Build a subquery of distinct (project_id, listed_id) pairs for rules of the given kind."""
    return f"""(
    SELECT DISTINCT project_id, try_cast(item AS BIGINT) AS listed_id
    FROM (SELECT *, trim(unnest(string_split(referenced_projects, ',')), ' ') AS item
          FROM rule_constraints)
    JOIN app_config ON config_id = rule_id
    WHERE section = 'rule' AND setting_name = '{rule}' AND qualifier = '{qualifier}'
      AND regexp_full_match(item, '[0-9]{{1,18}}'))"""


MANIFEST_REPLACE = f"""
SELECT DISTINCT * FROM project_cells
QUALIFY defined_at = max(defined_at) OVER (PARTITION BY {_PROJECT})"""

CONNECTION_REGISTER = f"""
SELECT site_id, object_name AS connection_name, document ->> 'server_name' AS server_name,
       document ->> 'database_name' AS database_name, document ->> 'provider' AS provider,
       project_name AS added_by, count(*) OVER (PARTITION BY {_OBJECT}) - 1 AS ignored_requests
FROM (SELECT *, if(json_valid(definition), definition, NULL)::JSON AS document
      FROM shared_objects WHERE object_type = 'connection')
QUALIFY row_number() OVER (PARTITION BY {_OBJECT} ORDER BY saved_at, save_id) = 1"""

_NEWEST_SAVES = f"""
newest_saves AS (
    FROM shared_objects
    QUALIFY row_number() OVER (PARTITION BY {_OBJECT} ORDER BY saved_at DESC, save_id DESC) = 1)"""

_WITH = f"""WITH {CELLS},
steps AS (
    SELECT {_PROJECT}, (row_number() OVER (
               PARTITION BY {_PROJECT}
               ORDER BY sequence_number, full_name, cell_name, parallel_executions))::INT
               AS step_number,
           full_name, cell_name, sequence_number, parallel_executions
    FROM ({MANIFEST_REPLACE})),
resolved_steps AS MATERIALIZED {_resolved_steps_sql(1)}"""

MANIFEST_IMPORT = (
    f"{_WITH} SELECT * EXCLUDE (package_name, {_SETTINGS}) FROM resolved_steps"
)

_NOTEBOOK_PACKAGES = f"""
matches AS (
    SELECT project_id, {_PROJECT}, count(path) AS files, min(repo_name) AS repo_name,
           min(path) AS path
    FROM projects
    LEFT JOIN (FROM code_files JOIN repo_scans USING (repo_name, scanned_at)
               WHERE age = 1 AND is_notebook) ON {_path_matches("path", "notebook_path")}
    WHERE notebook_path IS NOT NULL GROUP BY ALL),
notebook_packages AS MATERIALIZED (
    SELECT project_id,
           if(cell_index IS NULL, NULL,
              100 * row_number() OVER (PARTITION BY project_id ORDER BY cell_index))::INT
               AS sequence_number,
           CASE WHEN files = 0 THEN 'missing' WHEN files > 1 THEN 'ambiguous'
                WHEN cell_index IS NULL THEN 'empty' ELSE 'imported' END AS status,
           cell_name AS package_name, pattern, connection, source, {_PROJECT}, {_SETTINGS}
    FROM matches m
    LEFT JOIN code_cells c ON files = 1 AND (c.repo_name, c.path) = (m.repo_name, m.path))"""

NOTEBOOK_PROJECT_IMPORT = f"""WITH {CELLS}, {_NOTEBOOK_PACKAGES}
SELECT * EXCLUDE ({_PROJECT}, {_SETTINGS}) FROM notebook_packages"""

# Packages from both manifest and notebook projects. Manifest packages have a null project_id.
_IMPORTS = f"""{_WITH}, {_NOTEBOOK_PACKAGES}, {_NEWEST_SAVES},
imported AS MATERIALIZED (
    SELECT *, step_number AS step FROM resolved_steps WHERE status = 'resolved'
    UNION ALL BY NAME
    SELECT *, sequence_number AS step FROM notebook_packages WHERE status = 'imported'),
brought AS MATERIALIZED (
    SELECT project_id, {_PROJECT}, 'package' AS object_type, package_name AS object_name, source
    FROM imported
    UNION SELECT project_id, {_PROJECT}, 'connection', connection, NULL
    FROM imported WHERE connection <> ''
    UNION SELECT project_id, {_PROJECT}, 'parameter', name, NULL
    FROM {placeholders_sql("imported", "source")} WHERE NOT starts_with(name, 'sys:')),
impacts AS (
    SELECT project_id, site_id, b.project_name, object_type, object_name,
           CASE WHEN count(n.save_id) = 0 THEN 'new'
                WHEN object_type = 'package' AND bool_or(source IS DISTINCT FROM n.definition)
                THEN 'changed' ELSE 'unchanged' END AS status,
           coalesce(list(DISTINCT s.project_name ORDER BY s.project_name)
                        FILTER (s.project_name <> b.project_name), []) AS other_projects
    FROM brought b LEFT JOIN newest_saves n USING ({_OBJECT})
    LEFT JOIN shared_objects s USING ({_OBJECT}) GROUP BY 1, 2, 3, 4, 5)"""

REPO_REDEPLOY = f"""{_WITH}
SELECT DISTINCT {_PROJECT}, n.full_name, n.cell_name, o.status AS old_status,
       n.status AS new_status,
       CASE WHEN n.status = 'resolved' AND o.status <> 'resolved' THEN 'added'
            WHEN o.status = 'resolved' AND n.status <> 'resolved' THEN 'broken'
            WHEN o.source <> n.source THEN 'edited' END AS change
FROM {_resolved_steps_sql(2)} o JOIN resolved_steps n USING ({_PROJECT}, step_number)
WHERE change IS NOT NULL"""

IMPACT_CHECK = (
    f"{_IMPORTS} SELECT * EXCLUDE (project_id) FROM impacts WHERE project_id IS NULL"
)

NOTEBOOK_PROJECT_PREVIEW = f"""{_IMPORTS}
SELECT * EXCLUDE (project_name) FROM impacts WHERE project_id IS NOT NULL
UNION ALL
SELECT project_id, site_id, NULL, NULL, status, [] FROM notebook_packages WHERE status <> 'imported'
"""

MANIFEST_PROJECT_SETUP = f"""
WITH impact AS MATERIALIZED ({IMPACT_CHECK})
SELECT {_PROJECT}, ({_PROJECT}) NOT IN (SELECT ({_PROJECT}) FROM projects) AS is_new,
       manifest_rows, packages, manifest_rows - packages AS unresolved,
       count(*) FILTER (status = 'new') AS new_objects,
       count(*) FILTER (status = 'changed') AS changed_objects,
       coalesce(len(list_distinct(flatten(list(other_projects) FILTER (status = 'changed')))), 0)
           AS affected_projects
FROM (SELECT {_PROJECT}, count(*) AS manifest_rows, count(path) AS packages
      FROM ({MANIFEST_IMPORT}) GROUP BY ALL)
LEFT JOIN impact USING ({_PROJECT}) GROUP BY {_PROJECT}, manifest_rows, packages"""

_REFRESH_PROJECTS = """
refresh_projects AS (
    SELECT *, (SELECT config_id FROM app_config WHERE section = 'rule'
               AND setting_name = 'Cannot Run While Any' AND qualifier = 'Is Running') AS rule_id,
           string_agg(project_id, ',' ORDER BY project_id) OVER (PARTITION BY site_id)
               AS referenced_projects
    FROM projects WHERE starts_with(lower(project_name), 'metadata refresh'))"""

# New rules get random IDs, so their IDs are null here.
RULES_AFTER_REBUILD = f"""WITH {_REFRESH_PROJECTS}
SELECT *, false AS is_new
FROM rule_constraints ANTI JOIN refresh_projects USING (project_id, rule_id)
UNION ALL
SELECT NULL, 1, 'Minutes', project_id, rule_id, referenced_projects, NULL, NULL, true
FROM refresh_projects"""

REFRESH_PROJECT_SETUP = f"""WITH {_REFRESH_PROJECTS}
SELECT project_id, site_id,
       CASE WHEN notebook_path IS NOT NULL THEN 'notebook' WHEN resolved IS NOT NULL THEN 'manifest'
            ELSE 'none' END AS defined_by,
       coalesce(imported, resolved, 0) AS packages, coalesce(replaced, 0) AS rules_replaced,
       referenced_projects
FROM refresh_projects
LEFT JOIN (SELECT project_id, count(sequence_number) AS imported
           FROM ({NOTEBOOK_PROJECT_IMPORT}) GROUP BY ALL) USING (project_id)
LEFT JOIN (SELECT {_PROJECT}, count(path) AS resolved FROM ({MANIFEST_IMPORT}) GROUP BY ALL)
     USING ({_PROJECT})
LEFT JOIN (SELECT project_id, rule_id, count(*) AS replaced FROM rule_constraints GROUP BY ALL)
     USING (project_id, rule_id)"""


def _rendered_text_sql(
    texts: str, keys: str, value: str = "definition", is_masked: str = "false"
) -> str:
    """Build a subquery that renders each row's text from newest_saves and lists unresolved names."""
    return f"""(
    SELECT {keys},
           array_to_string(list_transform(string_split_regex(text, '{PLACEHOLDER}'),
                                          lambda plain, i: concat(plain, fills[i])), '')
               AS rendered,
           coalesce(unresolved, []) AS unresolved
    FROM {texts} LEFT JOIN (
        SELECT ({keys})::VARCHAR AS row_key,
               list(CASE WHEN {is_masked} AND (value IS NOT NULL OR form <> 'bare') THEN '***'
                         WHEN value IS NULL THEN coalesce(default_text, placeholder)
                         WHEN starts_with(default_text, '''')
                         THEN '''' || replace(value, '''', '''''') || '''' ELSE value END
                    ORDER BY position) AS fills,
               list(DISTINCT name ORDER BY name) FILTER (value IS NULL AND form = 'bare')
                   AS unresolved
        FROM (SELECT *, {value} AS value
              FROM {placeholders_sql(texts, "text")}
              LEFT JOIN (SELECT site_id, object_name AS name, definition FROM newest_saves
                         WHERE object_type = 'parameter') USING (site_id, name))
        GROUP BY ALL) ON row_key = ({keys})::VARCHAR)"""


RENDER_PARAMETERS = f"""WITH {_NEWEST_SAVES},
packages AS (
    SELECT site_id, object_name AS package_name, definition AS text
    FROM newest_saves WHERE object_type = 'package')
FROM {_rendered_text_sql("packages", "site_id, package_name")}"""

PROJECT_PUBLISH = f"""{_IMPORTS},
published AS MATERIALIZED (
    SELECT {_OBJECT},
           CASE WHEN save_id IS NULL THEN 'inserted' WHEN NOT is_brought THEN 'kept'
                WHEN coalesce(source, n.definition) IS DISTINCT FROM n.definition THEN 'updated'
                ELSE 'unchanged' END AS action,
           coalesce(source, n.definition) AS definition, projects
    FROM (SELECT {_OBJECT}, count(DISTINCT project_name) AS projects, bool_or(b) AS is_brought,
                 last(source ORDER BY project_name, source) FILTER (b) AS source
          FROM (SELECT *, true AS b FROM brought
                UNION ALL BY NAME SELECT *, false AS b FROM shared_objects) GROUP BY ALL)
    LEFT JOIN newest_saves n USING ({_OBJECT})),
packages AS (SELECT {_OBJECT}, definition AS text FROM published WHERE object_type = 'package')
SELECT published.*, rendered
FROM published LEFT JOIN {_rendered_text_sql("packages", _OBJECT)} USING ({_OBJECT})"""

_PROCESS_STEP = f"{_PROJECT}, project_id, step, package_name"
_PROCESS_TEXTS = ", ".join(
    f"max(rendered) FILTER (field = '{name}') AS {name}"
    for name in (*_PROCESS_SETTINGS, "source")
)
_PROCESS_VALUE = """CASE WHEN name IN ('sys:ProjectName', 'sys:JobName') THEN project_name
    WHEN name = 'sys:PackageName' THEN package_name ELSE definition END"""
_IS_SECRET = "regexp_matches(lower(name), 'password|pwd|secret|token')"

RENDER_PROCESS_SETTINGS = f"""{_IMPORTS},
texts AS MATERIALIZED (
    FROM (SELECT {_PROCESS_STEP}, {_SETTINGS}, source
          FROM imported WHERE pattern = 'Execute Process')
    UNPIVOT (text FOR field IN ({_SETTINGS}, source)))
SELECT {_PROCESS_STEP}, {_PROCESS_TEXTS},
       list_sort(list_distinct(flatten(list(unresolved)))) AS unresolved
FROM {_rendered_text_sql("texts", f"{_PROCESS_STEP}, field", _PROCESS_VALUE, _IS_SECRET)} GROUP BY ALL"""

CONNECTION_CHECK = f"""
SELECT site_id, connection_name,
       CASE WHEN c.server_name IS NULL OR c.database_name IS NULL THEN 'unreadable'
            WHEN listed IS NULL THEN 'unknown_server'
            WHEN NOT list_contains([lower(d.name) FOR d IN listed], lower(c.database_name))
            THEN 'unknown_database'
            WHEN last_scanned_at IS NULL THEN 'never_scanned' ELSE 'ok' END AS status,
       last_scanned_at
FROM ({CONNECTION_REGISTER}) c
LEFT JOIN (SELECT lower(server_name) AS server,
                  last(server_databases ORDER BY scanned_at, scan_id) AS listed
           FROM catalog_scans GROUP BY ALL) s ON s.server = lower(c.server_name)
LEFT JOIN (SELECT lower(server_name) AS server, lower(database_name) AS name,
                  max(scanned_at) AS last_scanned_at FROM catalog_scans GROUP BY ALL) scanned
       ON scanned.server = lower(c.server_name) AND scanned.name = lower(c.database_name)"""

UNUSED_CODE_CELLS = f"""{_WITH},
judged AS (
    SELECT *, EXISTS (FROM steps m WHERE lower(m.cell_name) = lower(c.cell_name)
                      AND {_path_matches("c.path", "m.full_name")})
              OR lower(c.path) LIKE '%.ipynb'
                 AND EXISTS (FROM projects WHERE {_path_matches("c.path", "notebook_path")}) AS used
    FROM code_cells c)
SELECT repo_name, path, cell_index, cell_name,
       NOT bool_or(used) OVER (PARTITION BY repo_name, path) AS whole_file
FROM judged QUALIFY NOT used"""

RULE_REFERENCE_CHECK = """
SELECT id, position, project_id, item,
       CASE WHEN number IS NULL THEN 'not_a_number'
            WHEN number NOT IN (SELECT project_id FROM projects) THEN 'unknown_project'
            WHEN row_number() OVER (PARTITION BY id, number ORDER BY position) > 1 THEN 'repeated'
       END AS problem
FROM (SELECT *, if(regexp_full_match(item, '[0-9]{1,18}'), try_cast(item AS BIGINT), NULL) AS number
      FROM (SELECT id, project_id, trim(unnest(items), ' ') AS item,
                   generate_subscripts(items, 1)::INT AS position
            FROM (SELECT *, string_split(referenced_projects, ',') AS items FROM rule_constraints)))
QUALIFY problem IS NOT NULL"""

PROJECT_WAIT_CLOSURE = f"""WITH RECURSIVE
direct AS MATERIALIZED {listed_projects("Must Wait Until All", "Has Succeeded")},
waits(project_id, waits_for, hops) USING KEY (project_id, waits_for) AS (
    SELECT *, 1 FROM direct
    UNION ALL
    SELECT DISTINCT * FROM (
        SELECT w.project_id, d.listed_id AS waits_for, hops + 1
        FROM waits w JOIN direct d ON d.project_id = w.waits_for)
    ANTI JOIN recurring.waits USING (project_id, waits_for))
SELECT *, (waits_for, project_id) IN (SELECT (project_id, waits_for) FROM waits) AS circular
FROM waits"""

PROJECT_IMPACT_GROUPS = f"""WITH RECURSIVE
links AS MATERIALIZED (
    SELECT DISTINCT site_id, a.project_name AS reached, b.project_name AS linked
    FROM shared_objects a JOIN shared_objects b USING ({_OBJECT}) WHERE object_type = 'package'),
reach AS (
    SELECT {_PROJECT}, project_name AS reached FROM shared_objects
    UNION SELECT {_PROJECT}, linked FROM reach JOIN links USING (site_id, reached))
SELECT {_PROJECT}, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL"""

BROKEN_CODE_REFERENCES = f"""{_WITH},
scans AS (
    SELECT *, lower(server_name) AS server, lower(database_name) AS db, row_number() OVER (
               PARTITION BY lower(server_name), lower(database_name)
               ORDER BY scanned_at DESC, scan_id DESC) AS age
    FROM catalog_scans),
seen AS (
    SELECT server, db, lower(table_schema) AS table_schema, lower(table_name) AS table_name,
           min(age) AS age, max(scanned_at) AS last_seen
    FROM catalog_tables JOIN scans USING (server_name, database_name, scanned_at) GROUP BY ALL)
SELECT DISTINCT {_PROJECT}, step_number, table_schema, table_name, connection,
       if(last_seen IS NULL, 'never_seen', 'dropped') AS status, last_seen
FROM {table_references_sql("resolved_steps")}
JOIN (SELECT site_id, connection_name AS connection, lower(server_name) AS server,
             lower(database_name) AS db FROM ({CONNECTION_REGISTER})) USING (site_id, connection)
SEMI JOIN scans USING (server, db)
LEFT JOIN seen USING (server, db, table_schema, table_name) WHERE age IS DISTINCT FROM 1"""

UNBOUND_STEP_PARAMETERS = f"""{_WITH}, {_NEWEST_SAVES},
bound AS (
    SELECT site_id, object_name AS name FROM newest_saves
    WHERE object_type = 'parameter' AND definition IS NOT NULL
    UNION SELECT site_id, connection_name || '_Database' FROM ({CONNECTION_REGISTER})
    WHERE database_name IS NOT NULL)
SELECT {_PROJECT}, step_number, package_name, field, name, count(*) AS uses
FROM resolved_steps JOIN ({EXTRACT_PARAMETERS}) USING (path, cell_index)
ANTI JOIN bound USING (site_id, name) WHERE form = 'bare' AND NOT is_system GROUP BY ALL"""
