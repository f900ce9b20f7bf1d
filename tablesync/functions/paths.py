"""Column expressions for parsing Windows file paths and matching manually entered paths."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.values import any_of


def file_name(path: Column | str) -> Column:
    """Return the path component after the last backslash."""
    return F.substring_index(path, "\\", -1)


def extension(path: Column | str) -> Column:
    """Return the text after the file name's last dot, preserving case; empty if there is no dot."""
    return F.regexp_extract(file_name(path), r"\.([^.]*)\z", 1)


def base_name(path: Column | str) -> Column:
    """Return the file name without its extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def has_extension(path: Column | str, extensions: Sequence[str]) -> Column:
    """Return true if the path has one of the given extensions (case-insensitive)."""
    return any_of(F.lower(path).endswith(f".{ext.lower()}") for ext in extensions)


def normalize_path(path: Column | str) -> Column:
    """Normalize a path for Windows-style comparison: lowercase, with backslash separators."""
    return F.translate(F.lower(path), "/", "\\")
