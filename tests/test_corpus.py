"""Tests for placeholder rendering, cell parsing, column usage and file ingestion."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablesync.functions import placeholders
from tablesync.plans.corpus import cells, ingest, parameters
from tablesync.plans.corpus.column_usage import extract_column_references
from tablesync.plans.corpus.files import Conventions
from tests.support import row_multiset, table

FILE_SCHEMA = "repo_name string, path string, contents string"
JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)


def make_repo_files(spark, *files):
    rows = [
        (repo, scan_time, f"C:\\repos\\{repo}\\{name}", scan_time, 1, None, text)
        for repo, scan_time, name, text in files
    ]
    return table(spark, "repo_files", rows)


def test_placeholder_rendering(spark):
    values = {
        "quote": "it's",
        "regex": "$1\\",
        "again": "${quote}",
        "empty": "",
        "a-b:c": "1",
    }
    cases = {
        "/*${quote}*/'x'/**/ /*${quote}*/x/**/": ("'it''s' it's", []),
        "<#${regex}#>'x'<##>${regex}": ("'$1\\'$1\\", []),
        "${again}${empty}${a-b:c}": ("${quote}1", []),
        "/*${no}*/'kept'/**/<#${no}#><##>": ("'kept'", []),
        "${z}${Quote}${z} ${} ${ z }": ("${z}${Quote}${z} ${} ${ z }", ["Quote", "z"]),
        "/*${quote}*/never\nclosed/**/": ("/*it's*/never\nclosed/**/", []),
        "/*${no}*/${quote}/**/": ("${quote}", []),
        "/*${empty}*/" + "long " * 50_000 + "/**/.": (".", []),
        None: (None, []),
    }
    rows = [(text, values) for text in cases]
    result_df = table(spark, "text string, bound map<string,string>", rows).select(
        "text",
        placeholders.render("text", F.col("bound")),
        placeholders.unresolved_names("text", F.col("bound")),
    )
    assert row_multiset(result_df) == row_multiset(
        [(text, *expected) for text, expected in cases.items()]
    )


def test_secrets_are_redacted_from_results(spark):
    # Dummy password used only for this test.
    files_df = make_repo_files(
        spark, ("a", JAN, "x.sql", "<#${Db_Password}#>'hunter2'<##> ${token}")
    )
    parameters_df = parameters.extract_parameters(cells.current_code_cells(files_df))
    defaults = dict(parameters_df.select("name", "default_value").collect())
    assert defaults == {"Db_Password": "***", "token": None}
    audit_rows = parameters.find_secret_defaults(files_df).collect()
    assert len(audit_rows) == 1
    assert "hunter2" not in repr(audit_rows)


def test_parse_cells_derives_names_and_preserves_unknown_settings(spark):
    notebook_cells = [
        {"cell_type": "code"},
        {"cell_type": "markdown", "source": ["# First\n", "##  Second \r\n", "#no"]},
        {"cell_type": "raw", "source": "# not a heading", "metadata": "not an object"},
        "not a cell",
        {
            "cell_type": "code",
            "source": "# comment",
            "metadata": {"jobmeta": {"retries": [1, 2]}},
        },
        {
            "cell_type": "code",
            "source": ["a", "b"],
            "metadata": {"jobmeta": {"cell_name": "Own"}},
        },
    ]
    files_df = table(
        spark,
        FILE_SCHEMA,
        [("r", "x.y\\v1.2.IPYNB", json.dumps({"cells": notebook_cells}))],
    )
    code_cells = (
        cells.parse_cells(files_df)
        .where("cell_type = 'code'")
        .orderBy("cell_index")
        .collect()
    )
    assert [(cell.cell_name, cell.source, cell.settings) for cell in code_cells] == [
        ("v1.2", "", None),
        ("Second", "# comment", {"retries": "[1,2]"}),
        ("Own", "ab", {"cell_name": "Own"}),
    ]


def test_malformed_files_are_retained_with_parse_error(spark):
    # Deliberately malformed files created for this test.
    expected_errors = {
        ("a.ipynb", None): "unreadable file",
        ("b.ipynb", '{"cells": []}}'): "invalid JSON",
        ("c.ipynb", "{'cells': []}"): "invalid JSON",
        ("d.ipynb", '{"cells": "[]"}'): "no array of cells",
        ("e.sql", '/* {"jobmeta": {}}'): "unclosed header",
        ("f.sql", "/* {} {} */"): "invalid JSON",
        ("g.sql", ""): None,
    }
    files_df = table(spark, FILE_SCHEMA, [("r", *file) for file in expected_errors])
    parsed_df = cells.parse_cells(files_df)
    expected = [(path, error) for (path, _), error in expected_errors.items()]
    assert row_multiset(parsed_df.select("path", "parse_error")) == row_multiset(
        expected
    )


def test_resolves_column_references_by_alias_name_and_wildcard(spark):
    expected_refs = {
        "SELECT a.[X], b.y FROM [s].[One] AS a JOIN s.two b": {
            "one x alias",
            "two y alias",
        },
        "SELECT b.* FROM [s].[one] JOIN [s].[two] b": {"two * wildcard"},
        "SELECT TOP (5) * FROM s.one; UPDATE s.two SET [y] = 1": {
            "one * wildcard",
            "two y name",
        },
        "SELECT count(*), 2 * x, 'y' /* y */ FROM s.one -- y": {"one x name"},
        "SELECT one.x, @y, y(1) FROM db.s.one WHERE 1 = 1": {"one x alias"},
        "SELECT [it's; --] FROM s.one": {"one it's; -- name"},
        "SELECT x AS y FROM one": {"one x name"},
        'SELECT "s"."one"."x" FROM "s"."one"': {"one x alias"},
        "INSERT [s].[one] (x) VALUES (1); DELETE two WHERE y = 1": {
            "one x name",
            "two y name",
        },
        "INSERT [s].[o]]ne] VALUES (1)": {"o]ne * wildcard"},
        "SELECT a.x, b.y FROM db..one a WITH (NOLOCK), two b": {
            "one x alias",
            "two y alias",
        },
        "UPDATE a SET x = 1 FROM one a": {"one x name"},
        "WITH two AS (SELECT a.x FROM one a) SELECT two.y FROM two": {"one x alias"},
    }
    queries_df = table(
        spark, "text string, code string", [(query, query) for query in expected_refs]
    )
    actual_refs = {query: set() for query in expected_refs}
    for row in extract_column_references(queries_df, "code").collect():
        if row.column_name in ("x", "y", "*", "it's; --"):
            actual_refs[row.text].add(f"{row.table_name} {row.column_name} {row.via}")
    assert actual_refs == expected_refs


def test_incremental_ingest_applies_only_changed_files(spark, store):
    old_files = [
        ("a", JAN, name, "old") for name in ("touched.sql", "edited.sql", "moved.sql")
    ]
    new_files = {"touched.sql": "old", "edited.sql": "new", "Moved.sql": "old"}
    first_batch_df = make_repo_files(spark, *old_files, ("b", JAN, "other.sql", "old"))
    second_batch_df = make_repo_files(
        spark, *[("a", FEB, *file) for file in new_files.items()]
    )
    ingest.ingest_files(store, first_batch_df)
    changes_df = ingest.ingest_files(store, first_batch_df.union(second_batch_df))
    assert row_multiset(
        changes_df.select(F.substring_index("path", "\\", -1), "action")
    ) == row_multiset(
        [("edited.sql", "update"), ("moved.sql", "delete"), ("Moved.sql", "insert")]
    )
    assert ingest.ingest_files(store, first_batch_df.union(second_batch_df)).isEmpty()
    stored_df = ingest.stored_code_cells(store).join(store.read(ingest.FILES), "path")
    assert row_multiset(
        stored_df.select("cell_name", "source", "changed_at")
    ) == row_multiset(
        [
            ("touched", "old", JAN),
            ("edited", "new", FEB),
            ("Moved", "old", FEB),
            ("other", "old", JAN),
        ]
    )
    assert store.progress[ingest.LAST_INGEST]["elapsed seconds"] > 0


def test_parse_cells_accepts_large_outputs_and_duplicate_json_keys(spark):
    output = json.dumps([{"data": {"image/png": "A" * 25_000_000}}])
    metadata = (
        '{"jobmeta": {"connection": "first", "pattern": "p", "connection": "last"}}'
    )
    contents = {
        "huge.ipynb": f'{{"cells": [{{"outputs": {output}, "source": "[1]", "metadata": {metadata}}}]}}',
        "twice.ipynb": f'{{"a":1, "a":2, "cells": [{{"source": ["[", "1]"], "metadata": {metadata}}}]}}',
        "twice.sql": f"/* {metadata} */ [1]",
    }
    parsed_df = cells.parse_cells(
        table(spark, FILE_SCHEMA, [("r", *file) for file in contents.items()])
    )
    expected = ("[1]", "last", {"pattern": "p", "connection": "last"})
    assert (
        parsed_df.select("source", "connection", "settings").collect() == [expected] * 3
    )


def test_late_arriving_scan_is_recorded_as_skipped(spark, store):
    for scan_time in (FEB, JAN, JAN):
        ingest.ingest_files(
            store,
            make_repo_files(spark, ("a", scan_time, "x.sql", str(scan_time))),
            parse=False,
        )
    assert row_multiset(store.read(ingest.SKIPPED_SCANS)) == row_multiset([("a", JAN)])
    assert store.read(ingest.FILES).first().contents == str(FEB)


def test_folder_ingest_reports_undecodable_files_and_handles_emptied_repo(
    spark, store, tmp_path
):
    # The second file is deliberately corrupt test data (invalid UTF-8).
    contents = {"a/ok.sql": b'/* {"own": {"pattern": "p"}} */', "b/bad.sql": b"\xc3("}
    for name, data in contents.items():
        (tmp_path / "repos" / name).parent.mkdir(parents=True)
        (tmp_path / "repos" / name).write_bytes(data)
    ingest.set_conventions(store, Conventions("D:\\code\\", "own"))
    ingest.ingest_folder(store, str(tmp_path / "repos"), JAN)
    assert store.read(ingest.UNREADABLE_FILES).first().full_name == "b\\bad.sql"
    assert ingest.stored_code_cells(store).first().pattern == "p"

    (tmp_path / "repos" / "a" / "ok.sql").unlink()
    changes_df = ingest.ingest_folder(store, str(tmp_path / "repos"), FEB)
    assert row_multiset(changes_df.select("path", "action")) == row_multiset(
        [("D:\\code\\a\\ok.sql", "delete")]
    )
    with pytest.raises(ValueError, match="were ingested with"):
        ingest.set_conventions(store, Conventions())
