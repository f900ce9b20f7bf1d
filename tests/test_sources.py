"""Tests for data sources: directory trees, export files, warehouse tables and live databases."""

import sqlite3
from datetime import datetime

import pytest

from tablesync.plans.catalog import inventory
from tablesync.plans.catalog.live import scan_databases
from tablesync.sources import warehouse
from tablesync.sources.databases import read_database_views
from tablesync.sources.exports import read_exports, write_export
from tablesync.sources.folders import scan_folder
from tablesync.sources.tables import read_checked_table
from tests.support import row_multiset, table

SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def test_scan_folder_finds_all_matching_files(spark, tmp_path):
    # The last file contains synthetic bytes that are deliberately invalid UTF-8.
    files = {
        "empty.sql": (b"", ""),
        "_drafts/.hidden/50% [a] ü.SQL": (b"a\r\nb", "a\r\nb"),
        "dir.sql/marked.ipynb": ("\ufeff{}".encode(), "{}"),
        "little.sql": ("\ufeff😀".encode("utf-16-le"), "😀"),
        "big.sql": ("\ufeffx".encode("utf-16-be"), "x"),
        "broken.sql": (b"\xc3\x28", None),
    }
    root = tmp_path / "my repos"
    for name, (data, _) in {**files, "skipped.sql.bak": (b"x", "x")}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(data)

    scanned_df = scan_folder(spark, str(root), ["sql", "ipynb"]).where(
        "last_write_time IS NOT NULL"
    )
    expected = [
        (name.replace("/", "\\"), len(data), text, text is None)
        for name, (data, text) in files.items()
    ]
    actual_df = scanned_df.selectExpr(
        "full_name", "length", "contents", "read_error IS NOT NULL"
    )
    assert row_multiset(actual_df) == row_multiset(expected)


def test_export_round_trip_preserves_values(spark, tmp_path):
    texts = [None, "", "NULL", " a ", "a,b", '"', '""', "\\", '\\"']
    texts += ["a\nb", "a\r\nb", "\r", "#", "売"]
    schema = "first string, time timestamp_ntz, last string"
    df = table(spark, schema, [(text, SAMPLE_TIMESTAMP, text) for text in texts])
    formats = {
        str(tmp_path / "a"): "csv",
        str(tmp_path / "b"): "csv",
        str(tmp_path / "c"): "json",
    }
    column_orders = [df.columns, ["time", "last", "first"], df.columns[::-1]]
    for (path, file_format), columns in zip(formats.items(), column_orders):
        write_export(df.select(columns), path, file_format)
    exports = read_exports(spark, formats, schema)
    assert row_multiset(exports.rows) == row_multiset(df.collect() * 3)
    assert exports.unfit.isEmpty()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_gzip_exports_are_compressed_and_round_trip(spark, tmp_path, file_format):
    schema = "name string, size int"
    path = tmp_path / "export"
    rows = [(' a,"b"\n', 1), ("", None), (None, 2)] * 5000
    write_export(table(spark, schema, rows).coalesce(1), str(path), file_format, "gzip")
    assert sum(file.stat().st_size for file in path.glob("part-*")) < len(rows)
    assert row_multiset(
        read_exports(spark, {str(path): file_format}, schema).rows
    ) == row_multiset(rows)


def test_reports_malformed_records(spark, tmp_path):
    # The second record in each file is synthetic and deliberately malformed.
    (tmp_path / "a.csv").write_text("EXTRA,Size,name\nx,1,a\nx,many,b\n")
    (tmp_path / "b.json").write_text('{"size": 2}\n{"size": \n')
    formats = {str(tmp_path / "a.csv"): "csv", str(tmp_path / "b.json"): "json"}
    exports = read_exports(spark, formats, "name string, size int")
    assert row_multiset(exports.rows) == row_multiset([("a", 1), (None, 2)])
    assert [row.file[-5:] for row in exports.unfit.orderBy("file").collect()] == [
        "a.csv",
        ".json",
    ]
    with pytest.raises(ValueError, match="no column colour"):
        read_exports(spark, formats, "name string, colour string")


def test_rejects_input_with_schema_mismatch(spark, tmp_path):
    invalid_df = table(spark, "config_id string, section string", [("1", "rule")])
    invalid_df.write.parquet(str(tmp_path / "app_config.parquet"))
    with pytest.raises(
        ValueError, match="config_id is string, not bigint.*qualifier is missing"
    ):
        read_checked_table(spark, str(tmp_path), "app_config")


def test_warehouse_appends_cast_values_and_enforce_schema(spark):
    database = warehouse.temporary_database(spark, "test")
    schema = "id int, at timestamp_ntz, note string"
    table_name = warehouse.create_table(spark, database, "notes", schema)
    string_schema = "a string, b string, c string"
    warehouse.append_by_position(
        table_name,
        table(spark, string_schema, [("1", str(SAMPLE_TIMESTAMP), ""), (None,) * 3]),
    )
    warehouse.append_by_name(
        table_name, table(spark, "NOTE string, id bigint", [("x", 2)])
    )

    with pytest.raises(ValueError, match="takes 3 values"):
        warehouse.append_by_position(table_name, table(spark, "a string", [("1",)]))
    with pytest.raises(ValueError, match="no column colour"):
        warehouse.append_by_name(table_name, table(spark, "colour string", [("red",)]))
    with pytest.raises(Exception, match="Column id of type int cannot hold 3000000000"):
        warehouse.append_by_name(
            table_name, spark.range(2).selectExpr("id * 3000000000 AS id")
        )

    stored_df = spark.table(warehouse.create_table(spark, database, "notes", schema))
    assert row_multiset(stored_df) == row_multiset(
        [(1, SAMPLE_TIMESTAMP, ""), (None, None, None), (2, None, "x")]
    )


def test_database_failure_does_not_block_other_databases(spark):
    def connect(target):
        if target["host"] == "down":
            raise ConnectionError("no route")
        connection = sqlite3.connect(":memory:")
        connection.execute("CREATE TABLE sizes AS SELECT 7 AS size, NULL AS note")
        if target["host"] == "up":
            connection.execute("CREATE TABLE flags AS SELECT 1 AS is_on")
        return connection

    hosts_df = table(spark, "host string", zip(["up", "down", "half"]))
    view_schemas = {"sizes": "SIZE int, note string", "flags": "is_on boolean"}
    status_df, views = read_database_views(hosts_df, connect, view_schemas)
    assert dict(status_df.collect()) == {
        "up": None,
        "down": "ConnectionError: no route",
        "half": "OperationalError: no such table: flags",
    }
    assert row_multiset(views["sizes"]) == row_multiset(
        [("up", 7, None), ("half", 7, None)]
    )
    assert row_multiset(views["flags"]) == row_multiset([("up", True)])


def test_live_database_is_catalogued_under_friendly_name(spark):
    rows_by_view = {
        "sys.databases": [(5, "sales", SAMPLE_TIMESTAMP)],
        "sys.schemas": [(1, "dbo"), (2, "sys")],
        "sys.objects": [(10, 1, "orders"), (11, 2, "orders")],
        "sys.columns": [(10, "id", True), (11, "id", False)],
        "INFORMATION_SCHEMA.TABLES": [("dbo", "orders", "BASE TABLE")],
        "INFORMATION_SCHEMA.COLUMNS": [("dbo", "orders", "id", 1, "NO", "int", None)],
    }

    class FakeConnection:
        """DB-API stub that returns canned results only when given the real host name."""

        def __init__(self, target):
            self.views = rows_by_view if target["host_name"] == "db01.example" else None

        def cursor(self):
            return self

        def execute(self, query):
            self.batches = [[], self.views.get(query.split()[-1], [])]

        def fetchmany(self, size):
            return self.batches.pop()

        def close(self):
            pass

    schema = "server_name string, database_name string, provider string"
    connections_df = table(spark, schema, [("DB01.example", "sales", None)])
    friendly_names_df = table(
        spark, "host_name string, friendly_name string", [("db01.example", "shop")]
    )
    scan = scan_databases(
        connections_df, FakeConnection, SAMPLE_TIMESTAMP, friendly_names_df
    )
    tables_df = inventory.tables(scan.catalog).select(
        "server_name", "table_name", "has_identity"
    )
    assert row_multiset(tables_df) == row_multiset([("shop", "orders", "Y")])
