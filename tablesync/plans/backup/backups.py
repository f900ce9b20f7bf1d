"""Parquet table backups, each with a manifest of row counts and checksums.

A backup replaces the previous one only after it has been read back and verified against its
source, so the last complete backup can be restored after any interruption.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.checksum import checksum
from tablesync.functions.values import quoted
from tablesync.operators.merge import replace_where
from tablesync.session import run_concurrently
from tablesync.sources.scratch import materialize
from tablesync.sources.store import (
    PartitionScope,
    TableStore,
    TableWrite,
    build_bucket_name,
    build_partition_name,
)

BACKUP_SUFFIX = ".BAK"

_LAYOUTS, _UNVERIFIED = "layouts", "unverified"


class VerificationError(RuntimeError):
    """Raised when a backup or replica does not match its source."""


@dataclass(frozen=True)
class BackupLayout:
    """The partition layout of a backup.

    Attributes:
        units: Columns that identify a backup unit. Each unit has its own manifest entry.
        buckets: Number of buckets to distribute the units across. If ``None``, each unit gets its
            own partition, which is suitable for up to a few thousand units.
    """

    units: Sequence[str] = ()
    buckets: int | None = None

    def piece(self) -> Column | None:
        """Return the partition name of a row or manifest entry, or ``None`` if unpartitioned."""
        cols = [F.col(name) for name in self.units]
        if not cols:
            return None
        return (
            build_bucket_name(self.buckets, *cols)
            if self.buckets
            else build_partition_name(*cols)
        )


def back_up(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    layout: BackupLayout = BackupLayout(),
    exclude: Collection[str] = (),
) -> None:
    """Back up all ``tables`` not in ``exclude``, replacing their previous backups."""
    start_backup(
        store, {name: tables[name] for name in tables if name not in exclude}, layout
    )
    finish_backup(store)


def start_backup(
    store: TableStore,
    tables: Mapping[str, DataFrame],
    layout: BackupLayout = BackupLayout(),
) -> None:
    """Stage the tables and their source manifests; they are not yet visible to ``restore``."""
    for name, df in tables.items():
        if any(_is_subpath(unquote(path), store.root) for path in df.inputFiles()):
            raise ValueError(
                f"{store.root} holds the source of {name}, so it cannot back it up"
            )

    def write_table(name: str, df: DataFrame) -> None:
        if layout.units:
            table_write = TableWrite(df, layout.piece(), order=layout.units)
            store.write(
                {
                    _data_table_name(name): table_write,
                    _source_manifest_table_name(name): _build_manifest(
                        name, df, layout
                    ),
                }
            )
        else:
            # Compute a single-entry manifest during the write to avoid rescanning the source.
            _, metrics = store.save_measured(
                _data_table_name(name), df, **_manifest_metrics(df)
            )
            store.progress[_source_manifest_table_name(name)] = metrics

    with store.atomically(complete=False):
        run_concurrently(
            store.spark, *[partial(write_table, *table) for table in tables.items()]
        )
        store.progress.setdefault(_LAYOUTS, {}).update(
            dict.fromkeys(tables, asdict(layout))
        )
        store.progress[_UNVERIFIED] = sorted(
            {*store.progress.get(_UNVERIFIED, ()), *tables}
        )


def finish_backup(store: TableStore) -> None:
    """Read back, verify and publish the backup staged by ``start_backup``, even after a restart."""

    def verify_table(name: str) -> None:
        layout = _read_layout(store, name)
        actual_df = store.save(
            _manifest_table_name(name),
            _build_manifest(name, store.read(_data_table_name(name)), layout),
        )
        if layout.units:
            _verify_manifests_match(
                store.read(_source_manifest_table_name(name)), actual_df, layout
            )
        elif (
            not store.progress[_source_manifest_table_name(name)].items()
            <= actual_df.first().asDict().items()
        ):
            raise VerificationError(
                f"The rows read back are not the rows written: {name}"
            )

    with store.atomically():
        unverified_tables = store.progress.pop(_UNVERIFIED, ())
        run_concurrently(
            store.spark, *[partial(verify_table, name) for name in unverified_tables]
        )


def restore(
    store: TableStore, name: str, unit: Mapping[str, object] | None = None
) -> DataFrame:
    """Read the last complete backup of a table, or a single unit from its partition.

    Files are sorted by unit, so the filter skips most of them.
    """
    published = store.published()
    if unit is None:
        return published.read(_data_table_name(name))
    unit_filter = reduce(
        operator.and_, [F.col(k).eqNullSafe(v) for k, v in unit.items()]
    )
    manifest_df = read_manifest(store, name).where(unit_filter)
    return (
        PartitionScope(published, _read_layout(published, name).piece(), manifest_df)
        .read(_data_table_name(name))
        .where(unit_filter)
    )


def read_manifest(store: TableStore, *names: str) -> DataFrame:
    """Return one entry per unit of each table's last complete backup, computed on read-back."""
    published = store.published()
    return reduce(
        DataFrame.unionByName,
        [published.read(_manifest_table_name(name)) for name in names],
    )


def copy_backup(source: TableStore, target: TableStore, name: str) -> DataFrame:
    """Sync a backup to a replica, rewriting only the partitions with a mismatched unit.

    Reads the replica's data rather than its manifest, so corruption is also detected. Returns each
    unit with its pre-sync ``source_rows``, ``copy_rows`` and ``state``: same, missing or differs.
    """
    published = source.published()
    data_table = _data_table_name(name)
    layout = _read_layout(published, name)
    expected_df = read_manifest(source, name)
    replica_df = target.salvage(
        data_table, published.read(data_table, pieces=()).schema
    )
    comparison_df = materialize(
        _compare_manifests(
            expected_df, _build_manifest(name, replica_df, layout), layout
        )
    )
    mismatched_df = comparison_df.where("state != 'same'")
    partition_col = layout.piece()
    has_same_layout = data_table in target and _read_layout(target, name) == layout
    if has_same_layout and mismatched_df.isEmpty():
        return comparison_df

    partitions = (
        PartitionScope(target, partition_col, mismatched_df).names
        if has_same_layout and layout.units
        else None
    )
    with target.atomically():
        df = published.read(data_table, pieces=partitions)
        target.write(
            {
                data_table: TableWrite(
                    df, partition_col, replaces=partitions, rebalance=False
                )
            }
        )
        actual_df = _build_manifest(
            name, target.read(data_table, pieces=partitions), layout
        )
        if partitions is not None:
            actual_df = replace_where(
                expected_df, actual_df, partition_col.isin(partitions)
            )
        _verify_manifests_match(
            expected_df, target.save(_manifest_table_name(name), actual_df), layout
        )
        target.progress.setdefault(_LAYOUTS, {})[name] = asdict(layout)
    return comparison_df


def _manifest_metrics(df: DataFrame) -> dict[str, Column]:
    non_null_count = sum(F.count(quoted(column)) for column in df.columns)
    return {
        "row_count": F.count("*"),
        "column_names": F.lit(",".join(df.columns)),
        "null_values": F.count("*") * len(df.columns) - non_null_count,
        "checksum": checksum(df.schema),
    }


def _build_manifest(name: str, df: DataFrame, layout: BackupLayout) -> DataFrame:
    aggs = {
        "table_name": F.lit(name),
        "backup_name": F.lit(_data_table_name(name)),
        **_manifest_metrics(df),
    }
    return df.groupBy(*layout.units).agg(
        *[agg.alias(column) for column, agg in aggs.items()]
    )


def _compare_manifests(
    expected_df: DataFrame, actual_df: DataFrame, layout: BackupLayout
) -> DataFrame:
    # Use a struct as the join key so that units with null values also match.
    join_key = F.struct("table_name", *layout.units).alias("unit")
    metrics = F.struct("row_count", "checksum")
    copy_rows = F.coalesce("copy.row_count", F.lit(0))
    state = F.when(F.col("source") == F.col("copy"), "same").when(
        copy_rows == 0, "missing"
    )
    return (
        expected_df.select(join_key, metrics.alias("source"))
        .join(actual_df.select(join_key, metrics.alias("copy")), "unit", "full_outer")
        .select(
            "unit.*",
            F.coalesce("source.row_count", F.lit(0)).alias("source_rows"),
            copy_rows.alias("copy_rows"),
            state.otherwise("differs").alias("state"),
        )
    )


def _verify_manifests_match(
    expected_df: DataFrame, actual_df: DataFrame, layout: BackupLayout
) -> None:
    mismatch = (
        _compare_manifests(expected_df, actual_df, layout)
        .where("state != 'same'")
        .first()
    )
    if mismatch:
        raise VerificationError(
            f"The rows read back are not the rows written: {mismatch}"
        )


def _is_subpath(path: str, parent_dir: str) -> bool:
    child = urlparse(path)
    parent = urlparse(parent_dir)
    return child[:2] == parent[:2] and f"{child.path}/".startswith(
        f"{parent.path.rstrip('/')}/"
    )


def _read_layout(store: TableStore, name: str) -> BackupLayout:
    saved_layout = store.progress[_LAYOUTS][name]
    return BackupLayout(tuple(saved_layout["units"]), saved_layout["buckets"])


def _data_table_name(name: str) -> str:
    return f"{name}{BACKUP_SUFFIX}"


def _manifest_table_name(name: str) -> str:
    return f"{name}.manifest"


def _source_manifest_table_name(name: str) -> str:
    return f"{name}.source_manifest"
