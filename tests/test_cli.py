"""End-to-end tests for the CLI."""

import pytest

from tablesync import cli
from tablesync.plans.logs import sql as logs_sql
from tablesync.sources.tables import read_table
from tests.support import assert_matches_sql, row_multiset


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_query_writes_result_to_output_dir(spark, run, sample_dir, tmp_path):
    run("query", "run_summary", "--data", sample_dir, "--output", tmp_path / "out")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), sample_dir, logs_sql.RUN_SUMMARY
    )


def test_read_shows_cells_from_ingested_folder(run, tmp_path, capsys):
    (tmp_path / "repos" / "sales").mkdir(parents=True)
    (tmp_path / "repos" / "sales" / "_load.sql").write_text("SELECT 42")
    run("ingest-folder", "--folder", tmp_path / "repos", "--store", tmp_path / "store")
    run("read", "sql_file_cells", "--store", tmp_path / "store")
    stdout = capsys.readouterr().out
    assert "C:\\repos\\sales\\_load.sql" in stdout
    assert "SELECT 42" in stdout


def test_clean_log_applies_retention_to_streamed_log(spark, run, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "run_log")
    store_dir = tmp_path / "store"
    log_df.write.parquet(str(tmp_path / "inbox"))
    run("stream", "log", "--inbox", tmp_path / "inbox", "--store", store_dir)
    run(
        "clean-log",
        "--data",
        odd_dir,
        "--store",
        store_dir,
        "--output",
        tmp_path / "out",
    )
    report_df = spark.read.parquet(str(tmp_path / "out"))
    totals_df = report_df.selectExpr(
        "sum(deleted_rows) > 0", "sum(deleted_rows + kept_rows)"
    )
    assert row_multiset(totals_df) == row_multiset([(True, log_df.distinct().count())])


def test_query_accepts_parameters(spark, run, sample_dir, tmp_path):
    query_args = [
        "query",
        "scan_coverage",
        "--data",
        sample_dir,
        "--output",
        tmp_path / "out",
    ]
    run(*query_args, "--set", "as_of", "2030-01-01")
    statuses = {
        row.status for row in spark.read.parquet(str(tmp_path / "out")).collect()
    }
    assert "overdue" in statuses and "recent" not in statuses
    with pytest.raises(SystemExit, match="no parameter colour"):
        run(*query_args, "--set", "colour", "red")


def test_preview_deploy_and_render_single_project(spark, run, odd_dir, tmp_path):
    def run_and_collect(*command):
        output_dir = tmp_path / "-".join(command[:2])
        run(
            *command,
            "--data",
            odd_dir,
            "--store",
            tmp_path / "store",
            "--output",
            output_dir
        )
        return spark.read.parquet(str(output_dir)).collect()

    run_and_collect("ingest-files")
    assert {
        row.project_name for row in run_and_collect("preview", "--project", "Backup")
    } == {"Backup"}
    assert {
        row.project_name for row in run_and_collect("deploy", "--project", "Backup")
    } == {"Backup"}
    assert run_and_collect("render", "packages")
    assert {row.project_name for row in run_and_collect("render", "processes")} <= {
        "Backup"
    }
