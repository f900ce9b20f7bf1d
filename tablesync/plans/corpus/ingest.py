"""Repository ingestion: stage files, merge them into the registry and parse the changed ones."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.operators.keys import filter_newer_rows, since_earliest
from tablesync.operators.merge import MergeSpec, filter_scope, replace_where
from tablesync.operators.snapshots import (
    PRESENCE_COLUMNS,
    Snapshots,
    number_snapshots,
    compute_snapshot_changes,
)
from tablesync.plans.corpus.cells import is_code, parse_cells
from tablesync.plans.corpus.files import (
    CODE_EXTENSIONS,
    FILE,
    REPO,
    REPO_SCAN,
    Conventions,
    to_repo_listings,
    file_records,
    is_notebook,
)
from tablesync.sources.folders import scan_folder
from tablesync.sources.scratch import materialize_with_metrics
from tablesync.sources.store import PartitionScope, TableStore, append

logger = logging.getLogger(__name__)

STAGED_SCANS = "staged_repo_scans"
STAGED_FILES = "staged_files"
INGESTED_SCANS = "ingested_repo_scans"
FILES = "files"
FILE_CHANGES = "file_changes"
NOTEBOOK_CELLS = "notebook_cells"
SQL_FILE_CELLS = "sql_file_cells"
SKIPPED_SCANS = "skipped_repo_scans"
UNREADABLE_FILES = "unreadable_files"
LAST_INGEST = "last ingest"

_FOLDER_REPOS = "folder_repos"
_CONVENTIONS = "conventions"
# The merge compares hashes only; contents are fetched afterwards for the changed files.
_SPEC = MergeSpec(FILE, ["contents_sha256"])


def get_conventions(store: TableStore) -> Conventions:
    """Return the conventions used to ingest and look up the store's files."""
    return Conventions(*store.progress.get(_CONVENTIONS, ()))


def set_conventions(store: TableStore, conventions: Conventions) -> None:
    """Set the store's conventions. They cannot be changed once files have been ingested."""
    if conventions == get_conventions(store):
        return
    if FILES in store:
        raise ValueError(
            f"The files in {store.root} were ingested with {get_conventions(store)}"
        )
    with store.atomically():
        store.progress[_CONVENTIONS] = list(conventions)


def ingest_files(
    store: TableStore, listings: DataFrame, parse: bool = True
) -> DataFrame:
    """Apply scans newer than their repository's last ingested scan and return the file changes.

    Changes are detected by file contents only. A file missing from its repository's scan is
    deleted. Late-arriving scans are skipped and recorded in ``SKIPPED_SCANS``.
    With ``parse=False``, the registry is updated but cells are not parsed or stored.
    """
    started_at = datetime.now(UTC)
    with store.atomically():
        staged = _stage_files(store, listings)
        changes = _merge_staged(store, staged, parse)
        store.progress[LAST_INGEST] = _timing(started_at, datetime.now(UTC))
    logger.info("Ingested files into %s: %s", store.root, store.progress[LAST_INGEST])
    return changes


def ingest_folder(store: TableStore, root: str, scanned_at: datetime) -> DataFrame:
    """Scan and ingest a folder of repositories, recording read errors in ``UNREADABLE_FILES``.

    If a repository previously seen in this folder no longer has any code files, all of its files
    are deleted from the registry.
    """
    scanned_files = scan_folder(store.spark, root, CODE_EXTENSIONS)
    listings = to_repo_listings(
        scanned_files, scanned_at, get_conventions(store).repos_folder
    )
    repos = listings.select(F.lit(root).alias("root"), *REPO)
    in_root = F.col("root") == root
    known_repos = store.read(_FOLDER_REPOS, repos.schema)
    scan_markers = known_repos.where(in_root).select(
        *REPO, timestamp(scanned_at).alias("scanned_at")
    )
    unreadable = scanned_files.where("read_error IS NOT NULL").select(
        "full_name", "read_error"
    )
    with store.atomically():
        repos = replace_where(known_repos, repos.distinct(), in_root)
        store.write({UNREADABLE_FILES: unreadable, _FOLDER_REPOS: repos})
        return ingest_files(
            store, listings.unionByName(scan_markers, allowMissingColumns=True)
        )


def with_hashes(files: DataFrame) -> DataFrame:
    """Add the ``contents_sha256`` column used for change detection."""
    return files.withColumn("contents_sha256", F.sha2("contents", 256))


def repo_partitions(store: TableStore, repos: DataFrame) -> PartitionScope:
    """Return the file and cell table partitions that contain the given repositories."""
    return PartitionScope(store, store.bucket(*REPO), repos)


def replace_file_cells(
    scope: PartitionScope, files: DataFrame, stale_keys: DataFrame
) -> dict[str, DataFrame]:
    """Return both cell tables with rows matching ``stale_keys`` replaced by cells of ``files``."""
    settings_key = get_conventions(scope.store).settings_key
    cells_by_table = {
        NOTEBOOK_CELLS: parse_cells(files.where(is_notebook()), settings_key),
        SQL_FILE_CELLS: parse_cells(files.where(~is_notebook()), settings_key),
    }
    return {
        table: replace_where(scope.read(table, cells.schema), cells, stale_keys)
        for table, cells in cells_by_table.items()
    }


def stored_cells(store: TableStore) -> DataFrame:
    """Read the cells of all registered files, including one row per malformed file."""
    return store.read(NOTEBOOK_CELLS).unionByName(store.read(SQL_FILE_CELLS))


def stored_code_cells(store: TableStore) -> DataFrame:
    """Read the code cells of all registered files."""
    return stored_cells(store).where(is_code())


def registered_files(store: TableStore) -> DataFrame:
    """Return the file registry with a ``malformed`` flag and cell counts for each file."""
    cells_by_file = stored_cells(store).groupBy(*FILE)
    counts = cells_by_file.agg(
        F.bool_or("malformed").alias("malformed"),
        F.count("cell_index").alias("cell_count"),
        F.count_if(is_code()).alias("code_cell_count"),
    )
    defaults = {"malformed": False, "cell_count": 0, "code_cell_count": 0}
    return store.read(FILES).join(counts, FILE, "left").fillna(defaults)


def _stage_files(store: TableStore, listings: DataFrame) -> Snapshots:
    """Overwrite the staging tables with the new scans and their notebooks and SQL files."""
    scan_keys = listings.select(*REPO_SCAN)
    ingested = store.read(INGESTED_SCANS, scan_keys.schema)
    pending, pending_metrics = materialize_with_metrics(
        scan_keys.distinct().subtract(ingested), count=F.count("*")
    )
    newer_scans = filter_newer_rows(pending, ingested, REPO, "scanned_at")
    scans, staged_metrics = store.save_measured(
        STAGED_SCANS, newer_scans, count=F.count("*")
    )
    if late_count := pending_metrics["count"] - staged_metrics["count"]:
        logger.warning("Skipped %d overtaken scans; see %s", late_count, SKIPPED_SCANS)
        skipped = (
            store.read(SKIPPED_SCANS, scan_keys.schema).union(pending).subtract(scans)
        )
        store.write({SKIPPED_SCANS: skipped})

    recent_listings = listings.where(since_earliest(scans, "scanned_at"))
    snapshots = number_snapshots(scans, recent_listings, REPO, ["scanned_at"])
    store.write(
        {
            STAGED_FILES: with_hashes(
                file_records(snapshots.rows, get_conventions(store).repos_folder)
            ),
            INGESTED_SCANS: append(scans),
        }
    )
    return Snapshots(REPO, snapshots.calendar, store.read(STAGED_FILES))


def _merge_staged(store: TableStore, staged: Snapshots, parse: bool) -> DataFrame:
    scope = repo_partitions(store, staged.calendar)
    versions = staged.rows.drop(*PRESENCE_COLUMNS).withColumnRenamed(
        "scanned_at", "changed_at"
    )
    registry = scope.read(FILES, versions.schema)
    changes = compute_snapshot_changes(staged, _SPEC, registry)
    changes = changes.select("key.repo_name", "scanned_at", "key.path", "action")
    changes = store.save(FILE_CHANGES, changes)

    # A file whose latest change is a delete is absent from that scan, so it is not upserted.
    latest_changes = changes.groupBy(*FILE).agg(F.max("scanned_at").alias("changed_at"))
    upserts = filter_scope(versions, latest_changes)
    stale_keys = changes.select(*FILE)
    cell_tables = replace_file_cells(scope, upserts, stale_keys) if parse else {}
    scope.write({FILES: replace_where(registry, upserts, stale_keys), **cell_tables})
    return changes


def _timing(started_at: datetime, ended_at: datetime) -> dict:
    return {
        "started": started_at.isoformat(),
        "ended": ended_at.isoformat(),
        "elapsed seconds": (ended_at - started_at).total_seconds(),
    }
