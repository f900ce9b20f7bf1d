"""Recursively read a directory of text files.

Spark's file sources skip empty files and any name that starts with a dot or an underscore.
A repository listing must be complete, or the merge would delete the omitted files. The executors
therefore list the tree breadth-first themselves, and the files are then repartitioned for reading.
"""

import codecs
import functools
import itertools
import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.functions.paths import has_extension
from tablesync.sources.filesystem import Folder
from tablesync.sources.scratch import materialize_with_metrics

logger = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "name string, is_folder boolean, length bigint, last_write_time timestamp_ntz"
)
_FILE_SCHEMA = f"{_ENTRY_SCHEMA}, encoding string, contents string, read_error string"
_FILES_PER_BATCH = 64
_FILES_PER_TASK = 5000


def scan_folder(spark: SparkSession, root: str, extensions: Sequence[str]) -> DataFrame:
    """Return one row per file under ``root`` with a matching extension, including its contents.

    ``full_name`` is the backslash-separated path relative to the root. Files are decoded as UTF-16
    if they have a UTF-16 BOM, otherwise as UTF-8. Files that cannot be read or decoded get null
    ``contents`` and a ``read_error``, and their count is logged as a warning. Failure to list a
    directory fails the job.
    """
    filesystem, root_path = Folder(spark, root).for_executors()
    parallelism = spark.sparkContext.defaultParallelism
    dirs_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    level_dfs, entry_count = [], 0
    while True:
        entries_df, counts = materialize_with_metrics(
            _list_entries(dirs_df, filesystem, root_path),
            folders=F.count_if("is_folder"),
            entries=F.count("*"),
        )
        level_dfs.append(entries_df)
        entry_count += counts["entries"]
        if not counts["folders"]:
            break
        dirs_df = entries_df.where("is_folder").repartition(
            min(counts["folders"], parallelism)
        )

    files_df = functools.reduce(DataFrame.union, level_dfs).where("NOT is_folder")
    files_df = files_df.where(has_extension("name", extensions))
    contents_df = _read_file_contents(
        files_df.repartition(max(parallelism, entry_count // _FILES_PER_TASK)),
        filesystem,
        root_path,
    )
    contents_df, error_metrics = materialize_with_metrics(
        contents_df,
        count=F.count("read_error"),
        first=F.expr("min(name || ': ' || read_error)"),
    )
    if error_metrics["count"]:
        logger.warning("Cannot read %(count)d files, such as %(first)s", error_metrics)
    full_name = F.translate("name", "/", "\\").alias("full_name")
    return contents_df.select(
        full_name, "length", "contents", "last_write_time", "encoding", "read_error"
    )


def _list_entries(
    dirs_df: DataFrame, filesystem: fs.FileSystem, root_path: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for directory in itertools.chain.from_iterable(
            batch["name"].to_pylist() for batch in batches
        ):
            entries = [
                {
                    "name": (
                        f"{directory}/{entry.base_name}"
                        if directory
                        else entry.base_name
                    ),
                    "is_folder": entry.type == fs.FileType.Directory,
                    "length": entry.size,
                    "last_write_time": entry.mtime,
                }
                for entry in filesystem.get_file_info(
                    fs.FileSelector(f"{root_path}/{directory}")
                )
            ]
            yield pa.RecordBatch.from_pylist(entries, schema)

    return dirs_df.mapInArrow(list_directories, _ENTRY_SCHEMA)


def _read_file_contents(
    entries_df: DataFrame, filesystem: fs.FileSystem, root_path: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_FILE_SCHEMA))

    def read_file(entry: dict) -> dict:
        try:
            with filesystem.open_input_file(f"{root_path}/{entry['name']}") as file:
                data = file.read()
            is_utf16 = data.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE))
            encoding = "utf-16" if is_utf16 else "utf-8"
            text = data.decode(encoding).lstrip("\ufeff")
            return entry | {"encoding": encoding, "contents": text}
        except (OSError, UnicodeDecodeError) as error:
            return entry | {"read_error": str(error)}

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    [read_file(entry) for entry in chunk], schema
                )

    return entries_df.mapInArrow(read_files, _FILE_SCHEMA)
