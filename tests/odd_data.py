"""Generate small input tables dominated by edge cases.

All data is synthetic, including the passwords and the malformed files. Values are drawn from
low-cardinality lists to produce name collisions, timestamp ties, and keys that are deleted and
later reappear.
"""

import itertools
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.support import arrow_table

BUSINESS_SCHEMAS = {
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_mktsegment string",
    "supplier": "s_suppkey bigint, s_name string",
    "part": "p_partkey bigint, p_retailprice double",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string,
                 o_orderdate timestamp_ntz, o_orderpriority string""",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double, l_returnflag string",
    "events": "event_id bigint",
}

_SERVERS = ["hub-erp-prod", "HUB-ERP-prod", "a/b=c%20 dev"]
_DATABASES = ["erp_core", "ERP_core", "", "TempDB"]
_SCHEMA_NAMES = ["dbo", "DBO", None]
_TABLES = ["Größe", "größe ", 'a,"b"\r\nc']
_COLUMNS = [
    "id",
    "ID",
    "id ",
    "order_id",
    "due_at",
    "NULL",
    "",
    "x\\",
    "😀",
    "\uffee",
    None,
]
_SCAN_TIMES = [
    datetime(2024, month, day, hour, 0, 0, 1)
    for month, day in [(1, 7), (1, 31), (2, 1), (2, 20), (3, 10)]
    for hour in (2, 9, 23)
]
_REPOS = ["alpha", "Alpha", "beta"]
_FILES = [
    "a.ipynb",
    "A.IPYNB",
    "b.ipynb",
    "_x\\.c.sql",
    "d.2\\e f%.SQL",
    "b.sql",
    "b.sql.bak",
    "g",
]
_CELL_NAMES = ["Load", "load", "Merge ü", "b"]
_PROJECTS = [
    "Metadata Refresh a",
    "METADATA REFRESH b",
    " Metadata Refresh",
    "Backup",
    "backup",
]
_CONNECTIONS = ["main", "Main", "other"]
_OBJECT_NAMES = {
    "package": _CELL_NAMES,
    "parameter": ["day", "open", "empty"],
    "connection": _CONNECTIONS,
}
_SQL_FRAGMENTS = [
    "SELECT s.[id], t.* FROM\t[DBO].[Größe] s join [dbo].[gone] t ON 1 = 1;",
    "insert INTO [dbo].[gone] ",
    "MERGE [x].[y]\nUSING [dbo].[größe ] ",
    "update [dbo].[Größe] xFROM [no].[table] ",
    "/*${day}*/'2024'/**/",
    "/*${day}*/7/**/${Day}",
    "<#${db-Password}#>'made-up'<##>",
    "<#${api_token}#>' '<##>",
    "/*${open}*/1\n/**/",
    "${sys:Run}${}${ no }${main_Database}",
    "/*${empty}*//**/",
]
_SQL_SOURCES = [" ".join(parts) for parts in itertools.permutations(_SQL_FRAGMENTS, 2)][
    ::9
]


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Write one Parquet file per input table."""
    random = Random(seed)
    for generate in (
        _generate_catalog,
        _generate_repositories,
        _generate_projects,
        _generate_run_log,
        _generate_business_tables,
        _generate_live_views,
    ):
        for name, rows in generate(random).items():
            random.shuffle(rows)
            table = arrow_table(BUSINESS_SCHEMAS.get(name, name), rows)
            pq.write_table(table, output_dir / f"{name}.parquet")


def _sample(random: Random, items, fraction: float) -> list:
    return [item for item in items if random.random() < fraction]


def _with_duplicates(random: Random, rows: list) -> list:
    return rows + _sample(random, rows, 0.1) + rows[:1] * (len(rows) // 2)


def _generate_catalog(random: Random) -> dict[str, list]:
    choice = random.choice
    scans = []
    tables = []
    columns = []
    constraints = []
    key_columns = []
    databases = list(itertools.product(_SERVERS, _DATABASES))
    for server, database in databases[:1] + _sample(random, databases[1:], 0.6):
        for scan_time in random.sample(_SCAN_TIMES, choice([1, 4, 9, 9])):
            scan_key = (server, database, scan_time)
            for _ in range(choice([0, 1, 1, 1, 1, 1, 2])):
                listed_databases = [
                    (choice([1, 2, 3, None]), name, choice([*_SCAN_TIMES[2:4], None]))
                    for name in random.choices([*_DATABASES, None], k=choice([0, 4, 7]))
                ]
                received_at = scan_time + timedelta(days=choice([0, 0, 0, 30]))
                tracked_ids = choice([None, [], [1, 1], [2, None]])
                listed_databases += _sample(random, [None], 0.2)
                scans.append(
                    (len(scans), *scan_key, received_at, listed_databases, tracked_ids)
                )
            names = list(enumerate(itertools.product(_SCHEMA_NAMES, _TABLES)))
            for object_id, name in _sample(random, names, choice([0, 0.7, 0.7, 0.7])):
                table_key, object_id = (*scan_key, *name), object_id % 5
                if random.random() < 0.9:
                    kind = choice(["BASE TABLE", "BASE TABLE", "VIEW", "view", None])
                    tables.append((*table_key, kind, object_id))
                for column in _sample(random, _COLUMNS, 0.85):
                    definition = (
                        choice([2] * 8 + [10, None]),
                        choice(["YES"] * 8 + ["NO", "YES!", None]),
                        choice(["int"] * 6 + ["text", None]),
                        choice([10] * 6 + [5, -1, None]),
                    )
                    is_identity = choice([False] * 12 + [True, None])
                    columns.append(
                        (*table_key, column, *definition, object_id, is_identity)
                    )
                for constraint in _sample(random, ["pk", "other"], 0.7):
                    kind = choice(
                        ["PRIMARY KEY", "Primary Key", "PRIMARY KEY ", "UNIQUE", None]
                    )
                    constraints.append((*table_key, constraint, kind))
                    constraint_columns = _sample(random, ["id", "order_id", None], 0.6)
                    key_columns += [
                        (*table_key, constraint, column_name)
                        for column_name in constraint_columns
                    ]
    return {
        "catalog_scans": scans,
        "catalog_tables": _with_duplicates(random, tables),
        "catalog_columns": _with_duplicates(random, columns),
        "catalog_constraints": _with_duplicates(random, constraints),
        "catalog_key_columns": _with_duplicates(random, key_columns),
    }


def _generate_settings(random: Random) -> dict:
    choices = {
        "cell_name": [*_CELL_NAMES, "", None, 7],
        "pattern": [
            "Execute SQL",
            "Dataflow",
            "Execute Process",
            "execute sql",
            "",
            ["x"],
        ],
        "connection": [*_CONNECTIONS, "", None],
        "executable": ["python", "", 1],
        "arguments_expr": _SQL_FRAGMENTS,
        "working_directory": _SQL_FRAGMENTS,
        "timeout": [30],
    }
    job_metadata = {
        key: random.choice(choices[key]) for key in _sample(random, choices, 0.8)
    }
    return random.choice([{"jobmeta": job_metadata}] * 6 + [{}, {"jobmeta": "text"}])


def _generate_notebook(random: Random) -> str:
    cells = []
    for _ in range(random.choice([0, 3, 5, 5, 5])):
        cell_type = random.choice(
            ["code", "code", "code", "markdown", "markdown", "raw", None]
        )
        headings = ["# Load \r\ntext", "x\n###### b\n####### no", "#no", " # no"]
        text = random.choice(_SQL_SOURCES if cell_type == "code" else headings)
        source = random.choice(
            [text, text, [text[:5], text[5:]], [text], '["a"]', None, []]
        )
        cells.append(
            {
                "cell_type": cell_type,
                "source": source,
                "metadata": _generate_settings(random),
            }
        )
    text = json.dumps({"cells": cells}, indent=1)
    return random.choice(
        [text] * 12 + ["\ufeff" + text, text[:-2], text + "}", '{"cells": 1}', ""]
    )


def _generate_sql_file(random: Random) -> str:
    header = json.dumps(_generate_settings(random))
    edge_case_prefixes = [
        "",
        f" /*{header}*/",
        f"\ufeff/*{header}*/",
        f"/*{header}",
        "/*{x}*/",
        "/* a */",
    ]
    prefix = random.choice([f"/*\r\n{header}\n*/\n"] * 8 + edge_case_prefixes)
    return f"{prefix}{random.choice(_SQL_SOURCES)} \t\r\n"


def _generate_repositories(random: Random) -> dict[str, list]:
    rows = []
    for repo in _REPOS:
        contents = {}
        for scan_time in sorted(random.sample(_SCAN_TIMES, random.choice([1, 3, 4]))):
            for name in _sample(random, _FILES, 0.4 if repo == "Alpha" else 0.85):
                if name not in contents or random.random() < 0.4:
                    text = (
                        _generate_notebook(random)
                        if "ipynb" in name.lower()
                        else _generate_sql_file(random)
                    )
                    contents[name] = random.choice([text] * 9 + [None])
                modified_at = random.choice([scan_time, None])
                encoding = random.choice(["utf-16", None])
                path = f"C:\\repos\\{repo}\\{name}"
                rows.append(
                    (repo, scan_time, path, modified_at, 1, encoding, contents[name])
                )
    return {"repo_files": _with_duplicates(random, rows)}


def _generate_projects(random: Random) -> dict[str, list]:
    choice = random.choice

    def generate_path_variant() -> str:
        path = f"{choice(_REPOS[1:])}\\{choice(_FILES[:6])}"
        return choice(
            [path, path.upper(), path.replace("\\", "/"), path.removesuffix(".ipynb")]
        )

    def generate_definition(object_type: str) -> str | None:
        target = {
            "server_name": choice([*_SERVERS, "none"]),
            "database_name": choice(_DATABASES),
        }
        definitions_by_type = {
            "package": _SQL_SOURCES,
            "parameter": ["it's", "$1\\", "${day}", ""],
            "connection": [json.dumps(target)] * 8
            + ['{"server_name": "x"}', '{"server_'],
        }
        return choice([*definitions_by_type[object_type], None])

    def generate_id_list() -> str | None:
        items = [
            *map(str, range(1, 13)),
            " 2 ",
            "02",
            "",
            "n/a",
            "999",
            "1" * 19,
            "3\n",
        ]
        return choice(
            [",".join(random.choices(items, k=choice([1, 2, 5])))] * 9 + [None]
        )

    def generate_shared_object(row_id: int, object_type: str) -> tuple:
        project_key = (choice(sites), choice(_PROJECTS))
        return (
            row_id,
            *project_key,
            object_type,
            choice(_OBJECT_NAMES[object_type]),
            generate_definition(object_type),
            choice(timestamps),
        )

    def generate_rule(index: int) -> tuple:
        project_id = random.randint(1, 14)
        rule_type = choice([2, 2, 3, 3, None])
        return (
            f"rule-{index}",
            5,
            None,
            project_id,
            rule_type,
            generate_id_list(),
            1,
            None,
        )

    timestamps, sites = _SCAN_TIMES[:3], [1, 2]
    object_types = random.choices(list(_OBJECT_NAMES), k=45)
    project_cells = [
        (
            site,
            name,
            timestamp,
            generate_path_variant(),
            choice(_CELL_NAMES),
            choice([100, 20, None]),
            choice([None, 2]),
        )
        for site, name, timestamp in _sample(
            random, itertools.product(sites, _PROJECTS, timestamps), 0.5
        )
        for _ in range(12)
    ]
    return {
        "projects": [
            (
                project_id,
                choice(sites),
                choice(_PROJECTS),
                choice([generate_path_variant(), None]),
                None,
            )
            for project_id in range(1, 17)
        ],
        "project_cells": _with_duplicates(random, project_cells),
        "shared_objects": [
            generate_shared_object(row_id, object_type)
            for row_id, object_type in enumerate(object_types)
        ],
        "rule_constraints": [generate_rule(index) for index in range(30)],
        "app_config": [
            (1, "rule", "Cannot Run While Any", "is running", None),
            (2, "rule", "Cannot Run While Any", "Is Running", None),
            (3, "rule", "Must Wait Until All", "Has Succeeded", None),
            (4, "retention", "control", "package", " 22 "),
            (5, "retention", "control", "package", "3"),
            (6, "retention", "control", "run", "0"),
            (7, "retention", "control", None, "1"),
            (8, "retention", "a/b ~ü", "package", "7"),
            (9, "retention", "a/b ~ü", "run", "100000"),
            (10, "retention", "", "package", "1"),
            (11, "retention", "", "run", "-1"),
            (12, "alerts", "control", "trace", "1"),
        ],
    }


def _generate_run_log(random: Random) -> dict[str, list]:
    choice, rows = random.choice, []
    days = [
        datetime(2024, month, day) for month, day in [(1, 30), (3, 10), (3, 25), (4, 1)]
    ]
    for project_id, run_index in _sample(
        random, itertools.product([1, 2, 3, 4, 99], range(16)), 0.7
    ):
        start_time = choice(days) + timedelta(minutes=choice([0, 0, 15, 100]))
        for _ in range(choice([1, 4, 14])):
            event_time = start_time + timedelta(
                minutes=choice([0, 0, 15, 150, 360, 361])
            )
            rows.append(
                (
                    len(rows),
                    choice(["control", "a/b ~ü", ""]),
                    project_id,
                    run_index * 40_000,
                    choice(["package"] * 6 + ["run", "run", "trace", None]),
                    choice(["start"] * 5 + ["end"] * 9 + ["fail", "FAIL", None]),
                    choice(["Load", "Load", "Load", "load", None]),
                    choice([event_time] * 9 + [None]),
                    event_time + timedelta(minutes=choice([0, 10, 11, 5000])),
                    choice([100, 100, 105, 1000, 1051, 10, 0, None]),
                    choice(["", "NULL", " a\nb ", None]),
                )
            )
    return {"run_log": _with_duplicates(random, rows)}


def _generate_business_tables(random: Random) -> dict[str, list]:
    choice = random.choice
    strings = ["a", "A", "a ", None]
    floats = [0.0, -0.0, float("nan"), None]
    return {
        "customer": [
            (key, choice(strings), choice([1, 13, None]), choice(strings))
            for key in range(80)
        ],
        "supplier": [],
        "part": [(key, choice(floats)) for key in range(5)],
        "orders": [
            (
                key,
                choice([1, 2, None]),
                choice(strings),
                choice([*_SCAN_TIMES, None]),
                choice(strings[2:]),
            )
            for key in range(40)
        ],
        "lineitem": [
            (choice(range(15)), choice([1, 2, None]), choice(floats), "R")
            for _ in range(70)
        ],
        "events": [(1,)],
    }


def _generate_live_views(random: Random) -> dict[str, list]:
    choice = random.choice
    states = {"hub-erp-prod": "online", _SERVERS[2]: "online", "none": "login_failed"}
    servers, objects, tables = [], [], []
    for host, state in states.items():
        listed_databases = [
            (choice([1, None]), name, None)
            for name in [*_DATABASES[::2], "tempdb", None]
        ]
        schemas = [
            (name, *schema)
            for name in _DATABASES
            for schema in enumerate(_SCHEMA_NAMES)
        ]
        servers.append(
            (
                host,
                host.replace("dev", "friendly"),
                state,
                listed_databases * 2,
                None,
                schemas,
            )
        )
        for database, (table_index, name) in itertools.product(
            _DATABASES, enumerate(_TABLES)
        ):
            column_names = _with_duplicates(random, _sample(random, _COLUMNS, 0.8))
            columns = [(column, 2, "YES", "int", 10) for column in column_names]
            key_metadata = [("pk", choice(["Primary Key", None]))], [
                ("pk", "id"),
                ("pk", "gone"),
                None,
            ]
            tables.append(
                (
                    host,
                    database,
                    "dbo",
                    name,
                    choice(["VIEW", None]),
                    columns,
                    *key_metadata,
                )
            )
            for schema_id in range(3):
                identity_flags = [(column, schema_id > 0) for column in column_names]
                object_id = 3 * table_index + schema_id
                objects.append(
                    (host, database, object_id, schema_id, name, "U", identity_flags)
                )
    return {
        "live_servers": servers,
        "live_objects": _with_duplicates(random, objects),
        "live_tables": _with_duplicates(random, tables),
    }
