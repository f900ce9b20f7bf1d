"""Delete log rows that are older than their configured retention period.

The log is partitioned by log database, log type and period, so one cutoff applies to all rows in a
partition. A purge drops the partitions before that cutoff, rewrites at most the one that contains
it, and reads no others. Databases are purged sequentially, and each completed one is checkpointed
so that a restart skips it.
"""

import logging
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import is_true, timestamp, parse_unsigned_int
from tablesync.sources.scratch import materialize_with_metrics
from tablesync.sources.store import (
    TableStore,
    TableWrite,
    append,
    build_partition_name,
    parse_partition_values,
)

logger = logging.getLogger(__name__)

LOG, PURGED = "run_log", "purged_rows"
POLICY = ["log_database", "log_type"]

Cutoffs = dict[str, datetime]
Period = Literal["day", "week", "month"]

_PURGED_SCHEMA = "log_database string, log_type string, deleted_rows bigint"
_PURGE = "purge in progress"
_PERIOD = "log period"


def log_date() -> Column:
    """Return a row's partition date from ``logged_at``, falling back to ``received_at``."""
    return F.to_date(F.coalesce("logged_at", "received_at"))


def log_partition_key(store: TableStore) -> Column:
    """Return the partition key expression for the stored log.

    Rows with a null ``logged_at`` never expire, so they go to the null log type partitions.
    """
    period = store.progress.get(_PERIOD, "day")
    period_start = log_date() if period == "day" else F.trunc(log_date(), period)
    log_type = F.when(F.isnotnull("logged_at"), F.col("log_type"))
    return build_partition_name(F.col("log_database"), log_type, period_start)


def store_log(store: TableStore, log: DataFrame, period: Period = "day") -> None:
    """Write the full log, partitioned by database, type and period.

    With daily partitions, a purge at midnight rewrites nothing. Longer periods produce fewer files.
    """
    with store.atomically():
        store.progress[_PERIOD] = period
        store.write({LOG: TableWrite(log, log_partition_key(store))})


def retention_policies(config: DataFrame) -> DataFrame:
    """Return the retention period in days per log database and type.

    To err on the side of keeping data, invalid values are ignored and the longest period is used.
    """
    return (
        config.where("section = 'retention'")
        .withColumn("days", parse_unsigned_int("setting_value", max_digits=5))
        .dropna(subset=["qualifier", "days"])
        .groupBy(
            F.col("setting_name").alias("log_database"),
            F.col("qualifier").alias("log_type"),
        )
        .agg(F.max("days").cast("int").alias("keep_days"))
    )


def purge_log(store: TableStore, policies: DataFrame, as_of: datetime) -> DataFrame:
    """Purge every database in the stored log, or resume an interrupted purge.

    Returns one row per database and log type with its policy, deleted and retained row counts,
    oldest retained timestamp, and a ``status_code`` of 0.
    """
    databases = sorted(
        {parse_partition_values(partition)[0] for partition in store.pieces(LOG)}
    )
    for database in databases:
        if database not in _purged_databases(store, as_of):
            purge_database(store, database, policies, as_of)
    with store.atomically():
        store.progress.pop(_PURGE, None)
    return _purge_report(store, policies)


def purge_database(
    store: TableStore, database: str, policies: DataFrame, as_of: datetime
) -> None:
    """Delete one database's expired rows and checkpoint its completion in the same transaction."""
    cutoffs = _cutoffs(store, database, policies, as_of)
    old_partitions = [
        p
        for p in store.pieces(LOG)
        if _partition_starts_before_cutoff(p, database, cutoffs)
    ]
    is_expired = _is_expired(cutoffs)
    counts, metrics = materialize_with_metrics(
        store.read(LOG, pieces=old_partitions)
        .groupBy(*POLICY, log_partition_key(store).alias("piece"))
        .agg(
            F.count_if(is_expired).alias("deleted_rows"),
            F.bool_and(is_expired).alias("emptied"),
        )
        .where("deleted_rows > 0"),
        pieces=F.collect_set("piece"),
        cut_pieces=F.collect_set(F.when(~F.col("emptied"), F.col("piece"))),
    )
    deleted_counts = counts.select(*POLICY, "deleted_rows")
    retained_df = store.read(LOG, pieces=metrics["cut_pieces"]).where(~is_expired)
    completed = _purged_databases(store, as_of)
    writes = {
        LOG: TableWrite(
            retained_df, log_partition_key(store), metrics["pieces"], rebalance=False
        ),
        PURGED: append(deleted_counts) if completed else TableWrite(deleted_counts),
    }
    with store.atomically():
        store.write(writes)
        store.progress[_PURGE] = {
            "as of": as_of.isoformat(),
            "done": [*completed, database],
        }
    logger.info("Purged log database %s", database)


def _cutoffs(
    store: TableStore, database: str, policies: DataFrame, as_of: datetime
) -> Cutoffs:
    """Return the retention cutoff for each stored log type that has a policy in ``database``."""
    is_stored = F.col("log_type").isin(
        {parse_partition_values(p)[1] for p in store.pieces(LOG)}
    )
    db_policies = policies.where(
        (F.col("log_database") == database) & is_stored
    ).collect()
    return {
        policy.log_type: as_of - timedelta(days=policy.keep_days)
        for policy in db_policies
    }


def _partition_starts_before_cutoff(
    partition: str, database: str, cutoffs: Cutoffs
) -> bool:
    log_database, log_type, start_date = parse_partition_values(partition)
    has_policy = log_database == database and log_type in cutoffs
    return has_policy and f"{start_date}T00:00:00" < cutoffs[log_type].isoformat()


def _is_expired(cutoffs: Cutoffs) -> Column:
    """Check if ``logged_at`` is strictly before its type's cutoff; false if either is missing."""
    timestamps = F.array(*map(timestamp, cutoffs.values())).cast("array<timestamp_ntz>")
    cutoff_by_type = F.map_from_arrays(
        F.lit(list(cutoffs)).cast("array<string>"), timestamps
    )
    return is_true(F.col("logged_at") < cutoff_by_type[F.col("log_type")])


def _purged_databases(store: TableStore, as_of: datetime) -> list[str]:
    checkpoint = store.progress.get(_PURGE)
    return (
        checkpoint["done"]
        if checkpoint and checkpoint["as of"] == as_of.isoformat()
        else []
    )


def _purge_report(store: TableStore, policies: DataFrame) -> DataFrame:
    retained_df = store.read(LOG).select(*POLICY, "logged_at")
    totals = (
        retained_df.unionByName(
            store.read(PURGED, _PURGED_SCHEMA), allowMissingColumns=True
        )
        .groupBy(*POLICY)
        .agg(
            F.coalesce(F.sum("deleted_rows"), F.lit(0)).alias("deleted_rows"),
            F.count_if(F.isnull("deleted_rows")).alias("kept_rows"),
            F.min("logged_at").alias("oldest_kept"),
        )
    )
    return totals.join(policies, POLICY, "left").selectExpr(
        *POLICY,
        "keep_days",
        "deleted_rows",
        "kept_rows",
        "oldest_kept",
        "0 AS status_code",
    )
