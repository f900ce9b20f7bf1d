"""The command line: run a job against a lasting store, or write a query's result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from functools import partial
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tablesync.plans.backup import backups, databases
from tablesync.plans.backup import queries as backup_queries
from tablesync.plans.business import queries as business_queries
from tablesync.plans.catalog import queries as catalog_queries
from tablesync.plans.catalog import refresh
from tablesync.plans.catalog.raw import RawCatalog
from tablesync.plans.corpus import ingest
from tablesync.plans.corpus import queries as corpus_queries
from tablesync.plans.corpus.files import Conventions
from tablesync.plans.logs import queries as log_queries
from tablesync.plans.logs import retention
from tablesync.plans.projects import deployment, objects, processes, publishing
from tablesync.plans.projects import queries as project_queries
from tablesync.plans.projects.importing import Selection
from tablesync.session import build_session
from tablesync.sources.housekeeping import compact_table
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_checked_table, read_table, stream_table
from tablesync.streaming import catalog as catalog_streams
from tablesync.streaming import files as file_streams
from tablesync.streaming import logs as log_streams
from tablesync.streaming.sink import start_stream

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    catalog_queries,
    corpus_queries,
    project_queries,
    log_queries,
    backup_queries,
    business_queries,
)
# Each stream with the table that it reads and the function that applies a batch.
STREAMS = {
    "tables": ("catalog_scans", catalog_streams.refresh_tables),
    "columns": ("catalog_columns", catalog_streams.upsert_columns),
    "files": ("repo_files", file_streams.upsert_files),
    "log": ("run_log", log_streams.land_rows),
    "runs": ("run_log", log_streams.update_runs),
    "failure-rates": ("run_log", log_streams.update_failure_rates),
    "package-durations": ("run_log", log_streams.update_package_durations),
}
# How the text of a query parameter becomes a value of each type that can be given.
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, and write its report to ``--output`` or show its first rows."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    report = arguments.command(build_session(), arguments)
    if report is not None and arguments.output:
        report.write.parquet(arguments.output)
    elif report is not None:
        report.show(truncate=60)


def discover_queries(modules: Iterable[ModuleType]) -> dict[str, Query]:
    """The public functions that the given ``queries`` modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _refresh_catalog(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Apply new catalog scans to the stored current state and histories."""
    store = _open_store(spark, arguments)
    catalog = RawCatalog.read(spark, arguments.data, read_checked_table)
    if arguments.only:
        return refresh.refresh_database(store, catalog, *arguments.only)
    return refresh.refresh_catalog(store, catalog)


def _ingest_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Ingest new repository scans from the table repo_files."""
    listings = read_checked_table(spark, arguments.data, "repo_files")
    return ingest.ingest_files(_open_file_store(spark, arguments), listings)


def _ingest_folder(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Scan a folder whose subfolders are repositories, and ingest it."""
    return ingest.ingest_folder(
        _open_file_store(spark, arguments), arguments.folder, _utc_now()
    )


def _preview(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Show what deploying projects would do to the shared objects, and change nothing."""
    return deployment.preview(*_load_deployment_inputs(spark, arguments))


def _deploy(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Import projects from the ingested files, publish their objects, and list what fails."""
    return deployment.deploy(*_load_deployment_inputs(spark, arguments))


def _render(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Fill the parameters into the published packages, or into the imported process steps."""
    store = _open_store(spark, arguments)
    saves = read_table(spark, arguments.data, "shared_objects")
    registry = publishing.current_registry(store, saves)
    if arguments.what == "packages":
        return objects.render_packages(registry)
    imported = map(
        store.read, (deployment.MANIFEST_PACKAGES, deployment.NOTEBOOK_PACKAGES)
    )
    return processes.render_processes(*imported, registry)


def _set_up_projects(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Set up the projects that have a manifest, from the ingested files."""
    store = _open_store(spark, arguments)
    read = partial(read_table, spark, arguments.data)
    return deployment.set_up_manifest_projects(
        store, read("project_cells"), read("projects"), read("shared_objects")
    )


def _set_up_refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Import the catalog refresh projects and rebuild the rules that keep them apart."""
    names = (
        "projects",
        "project_cells",
        "shared_objects",
        "rule_constraints",
        "app_config",
    )
    tables = [read_table(spark, arguments.data, name) for name in names]
    return deployment.set_up_exclusive_projects(_open_store(spark, arguments), *tables)


def _redeploy(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Ingest new repository scans and import the manifests that they affect again."""
    listings = read_checked_table(spark, arguments.data, "repo_files")
    return deployment.redeploy(_open_store(spark, arguments), listings)


def _clean_log(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Delete the expired rows of a log that the stream 'log' has landed."""
    policies = retention.retention_policies(
        read_checked_table(spark, arguments.data, "app_config")
    )
    return retention.purge_log(_open_store(spark, arguments), policies, arguments.as_of)


def _back_up_databases(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Back up the catalog rows of every database, and copy the backups to a second folder."""
    catalog = RawCatalog.read(spark, arguments.data)
    return databases.back_up_databases(
        catalog.scans,
        catalog.columns,
        arguments.store,
        arguments.copy,
        arguments.exclude,
    )


def _back_up_tables(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Back up whole tables of the data folder."""
    store = _open_store(spark, arguments)
    tables = {
        name: read_table(spark, arguments.data, name) for name in arguments.tables
    }
    backups.back_up(store, tables)
    return backups.read_manifest(store, *arguments.tables)


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep a store up to date from the Parquet files that arrive in a folder."""
    table, apply_batch = STREAMS[arguments.name]
    if arguments.name == "tables":
        if not arguments.data:
            raise SystemExit(
                "The stream 'tables' needs --data, where the scans' rows lie"
            )
        apply_batch = partial(apply_batch, data_dir=arguments.data)
    store = _open_file_store(spark, arguments)
    store.progress.setdefault(log_streams.RUNS_PER_PIECE, arguments.runs_per_piece)
    stream = stream_table(spark, arguments.inbox, table, arguments.files_per_batch)
    start_stream(stream, store, apply_batch, arguments.every).awaitTermination()


def _read(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Read a stored table as the last completed job left it."""
    return _open_store(spark, arguments).published().read(arguments.table)


def _superseded(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the paths in a store that can be removed while no job is using it."""
    print(*_open_store(spark, arguments).superseded_paths(), sep="\n")


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Rewrite the pieces of a stored table that many appends have scattered over folders."""
    compact_table(_open_store(spark, arguments), arguments.table)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run one of the reports, or a job from an empty store, on the data folder."""
    query = discover_queries(QUERY_MODULES)[arguments.name]
    return query(
        spark,
        arguments.data,
        **dict(_parse_parameter(query, *pair) for pair in arguments.set),
    )


def _queries(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the queries and what each returns."""
    for name, query in discover_queries(QUERY_MODULES).items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_store(spark: SparkSession, arguments: argparse.Namespace) -> TableStore:
    return TableStore(spark, arguments.store, arguments.buckets)


def _open_file_store(spark: SparkSession, arguments: argparse.Namespace) -> TableStore:
    store = _open_store(spark, arguments)
    given = {
        name: value
        for name in Conventions._fields
        if (value := getattr(arguments, name))
    }
    ingest.set_conventions(store, ingest.get_conventions(store)._replace(**given))
    return store


def _load_deployment_inputs(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple:
    names = ("projects", "project_cells", "shared_objects")
    tables = [read_table(spark, arguments.data, name) for name in names]
    selection = Selection(arguments.site, arguments.project, arguments.notebook)
    return _open_store(spark, arguments), *tables, selection


def _parse_parameter(query: Query, name: str, text: str) -> tuple[str, object]:
    kind = query.__annotations__.get(name)
    for plain, parse in _PARSERS.items():
        if kind in (plain, plain | None):
            return name, parse(text)
        if get_args(kind) == (plain,):
            return name, [parse(item) for item in text.split(",")]
    raise SystemExit(f"{query.__name__} has no parameter {name} that can be set here")


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablesync", description=__doc__)
    parser.add_argument("--buckets", type=int, help="pieces per table of a new store")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    folders = {
        "data": "folder of input tables, each named <table>.parquet",
        "store": "folder in which the job keeps its tables",
        "folder": "folder of repositories",
        "copy": "folder for the second copy",
        "inbox": "folder in which Parquet files arrive",
    }

    def add(command: Callable, *needed_folders: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for folder in needed_folders:
            options.add_argument(f"--{folder}", required=True, help=folders[folder])
        options.add_argument(
            "--output", help="new folder for the whole report, as Parquet"
        )
        return options

    def with_conventions(options: argparse.ArgumentParser) -> argparse.ArgumentParser:
        options.add_argument(
            "--repos-folder", help="what project paths are relative to"
        )
        options.add_argument("--settings-key", help="metadata key of the job settings")
        return options

    options = add(_refresh_catalog, "data", "store")
    options.add_argument("--only", nargs=2, metavar=("SERVER", "DATABASE"))
    with_conventions(add(_ingest_files, "data", "store"))
    with_conventions(add(_ingest_folder, "folder", "store"))
    for options in (add(_preview, "data", "store"), add(_deploy, "data", "store")):
        options.add_argument("--site", type=int, help="only this site's projects")
        options.add_argument("--project", help="only the project of this name")
        options.add_argument("--notebook", help="take that project from this notebook")
    add(_render, "data", "store").add_argument(
        "what", choices=("packages", "processes")
    )
    add(_set_up_projects, "data", "store")
    add(_set_up_refresh, "data", "store")
    add(_redeploy, "data", "store")
    options = add(_clean_log, "data", "store")
    options.add_argument(
        "--as-of", type=datetime.fromisoformat, default=_utc_now(), help="UTC"
    )
    options = add(_back_up_databases, "data", "store", "copy")
    options.add_argument("--exclude", nargs="*", default=databases.EXCLUDED_DATABASES)
    add(_back_up_tables, "data", "store").add_argument("tables", nargs="+")
    options = with_conventions(add(_stream, "inbox", "store"))
    options.add_argument("name", choices=STREAMS)
    options.add_argument("--data", help=folders["data"])
    options.add_argument(
        "--every", help="pause between batches; without it, catch up and end"
    )
    options.add_argument("--files-per-batch", type=int, default=1000)
    options.add_argument(
        "--runs-per-piece", type=int, default=log_streams.DEFAULT_RUNS_PER_PIECE
    )
    add(_read, "store").add_argument("table")
    add(_superseded, "store")
    add(_compact, "store").add_argument("table")
    options = add(_query, "data")
    options.add_argument(
        "name", choices=discover_queries(QUERY_MODULES), metavar="NAME"
    )
    options.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    add(_queries)
    return parser
