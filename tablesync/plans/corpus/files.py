"""Repository file listings. Each scan is a full snapshot of a repository's files."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions import paths
from tablesync.functions.values import timestamp
from tablesync.operators.joins import look_up
from tablesync.operators.keys import latest_times, non_key_columns

REPOS_FOLDER = "C:\\repos\\"
SETTINGS_KEY = "jobmeta"
NOTEBOOK_EXTENSION, SQL_EXTENSION = "ipynb", "sql"
CODE_EXTENSIONS = (NOTEBOOK_EXTENSION, SQL_EXTENSION)

REPO = ["repo_name"]
FILE = [*REPO, "path"]
REPO_SCAN = [*REPO, "scanned_at"]
SCANNED_FILE = [*REPO_SCAN, "path"]


class Conventions(NamedTuple):
    """The base folder for user-supplied paths and the metadata key that holds job settings."""

    repos_folder: str = REPOS_FOLDER
    settings_key: str = SETTINGS_KEY


def to_repo_listings(
    scanned_files: DataFrame, scanned_at: datetime, repos_folder: str
) -> DataFrame:
    """Convert a folder scan to repository listings, with paths rooted at ``repos_folder``."""
    return scanned_files.select(
        F.substring_index("full_name", "\\", 1).alias("repo_name"),
        timestamp(scanned_at).alias("scanned_at"),
        F.concat(F.lit(repos_folder), "full_name").alias("path"),
        "last_write_time",
        "length",
        "encoding",
        "contents",
    )


def is_notebook() -> Column:
    """Return a predicate that matches file or cell rows whose ``path`` is a notebook."""
    return paths.has_extension("path", [NOTEBOOK_EXTENSION])


def code_files(listings: DataFrame) -> DataFrame:
    """Filter listings to notebooks and SQL files."""
    return listings.where(paths.has_extension("path", CODE_EXTENSIONS))


def current_files(listings: DataFrame) -> DataFrame:
    """Return the deduplicated notebooks and SQL files from each repository's latest scan."""
    latest_scans = latest_times(listings, REPO, "scanned_at")
    latest_files = look_up(code_files(listings), latest_scans, REPO_SCAN, "left_semi")
    return latest_files.select(*FILE, "contents").dropDuplicates(FILE)


def file_records(listings: DataFrame, repos_folder: str = REPOS_FOLDER) -> DataFrame:
    """Build one staging record per scan and code file.

    ``full_name`` is the path relative to ``repos_folder``.
    """
    path_cols = {
        "full_name": F.replace("path", F.lit(repos_folder)),
        "base_name": paths.base_name("path"),
        "extension": paths.extension("path"),
    }
    other_cols = non_key_columns(listings, [*SCANNED_FILE, "encoding"])
    deduplicated = code_files(listings).dropDuplicates(SCANNED_FILE)
    return deduplicated.withColumns(path_cols).select(
        *SCANNED_FILE, *path_cols, *other_cols
    )
