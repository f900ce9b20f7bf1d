"""Ingest the run log and incrementally update run summaries, failure rates and package durations.

The stream may redeliver a row at any time. Duplicates are identical in every column, so they land
in the same partition, and a batch only needs to deduplicate against the partitions it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import epoch_hour, micros_between
from tablesync.operators.merge import filter_scope, replace_where
from tablesync.operators.ordering import with_preceding_totals
from tablesync.plans.logs.retention import LOG, log_date, log_partition_key
from tablesync.plans.logs.runs import (
    EXECUTION,
    combine_summaries,
    filter_package_rows,
    row_summaries,
)
from tablesync.sources.store import (
    PartitionScope,
    TableStore,
    TableWrite,
    append,
    build_partition_name,
)

RUNS = "runs"
FAILURE_RATES = "failure_rates"
PACKAGE_DURATIONS = "package_durations"
SEEN_IDS = "seen_log_ids"
PACKAGE_EVENTS = "package_events"

LATE_ARRIVAL_THRESHOLD = timedelta(minutes=10)
PERIOD, PERIOD_STEP = "1 hour", "15 minutes"
# Maximum lookback when matching a finish event to its start event.
MAX_PACKAGE_DURATION = timedelta(hours=6)

# Progress metadata key and default for runs per partition, which is fixed at a store's first batch.
RUNS_PER_PIECE = "runs per piece"
DEFAULT_RUNS_PER_PIECE = 1000


def land_rows(store: TableStore, rows: DataFrame) -> None:
    """Deduplicate and append log rows, partitioned by database, type and day for retention."""
    partition_expr = log_partition_key(store)
    existing_df = PartitionScope(store, partition_expr, rows).read(LOG, rows.schema)
    store.write(
        {
            LOG: append(
                rows.distinct().join(existing_df, "log_id", "left_anti"), partition_expr
            )
        }
    )


def read_ingested_logs(store: TableStore) -> DataFrame:
    """Read the stored log, adding ``log_date`` and an ``is_late`` flag for late-arriving rows."""
    is_late = F.col("received_at") > F.col("logged_at") + F.lit(LATE_ARRIVAL_THRESHOLD)
    derived_columns = {
        "log_date": log_date(),
        "is_late": F.coalesce(is_late, F.lit(False)),
    }
    return store.read(LOG).withColumns(derived_columns)


def update_runs(store: TableStore, rows: DataFrame) -> None:
    """Merge new log rows into the stored run summaries."""
    scope = PartitionScope(store, _run_range_partition(store), rows)
    new_df, seen_ids_write = _deduplicate_across_batches(
        scope, rows.drop("package_name", "message")
    )
    summaries_df = row_summaries(new_df)
    existing_df = scope.read(RUNS, summaries_df.schema).select(*summaries_df.columns)
    scope.write(
        {
            RUNS: combine_summaries(existing_df.unionByName(summaries_df)),
            SEEN_IDS: seen_ids_write,
        }
    )


def update_failure_rates(store: TableStore, rows: DataFrame) -> None:
    """Update package counts and failure rates per log database and sliding window."""

    def assign_windows(finish_events_df: DataFrame) -> DataFrame:
        return finish_events_df.select(
            "log_database",
            F.window("logged_at", PERIOD, PERIOD_STEP)["start"].alias("period_start"),
            F.lit(1).alias("finished"),
            (F.col("event") == "fail").cast("int").alias("failed"),
        )

    incoming_df = rows.where("log_type = 'package' AND event IN ('end', 'fail')")
    incoming_df = incoming_df.select(
        "log_id", "run_id", "log_database", "event", "logged_at"
    )
    new_df, seen_ids_write = _deduplicate_across_batches(
        PartitionScope(store, _run_range_partition(store), incoming_df), incoming_df
    )
    windowed_df = assign_windows(new_df)
    week_scope = PartitionScope(
        store,
        build_partition_name(F.trunc("period_start", "week")),
        assign_windows(incoming_df),
    )
    rates_df = (
        windowed_df.unionByName(
            week_scope.read(FAILURE_RATES, windowed_df.schema).select(
                *windowed_df.columns
            )
        )
        .groupBy("log_database", "period_start")
        .agg(F.sum("finished").alias("finished"), F.sum("failed").alias("failed"))
        .withColumn("failure_rate", F.col("failed") / F.col("finished"))
    )
    week_scope.write({FAILURE_RATES: rates_df, SEEN_IDS: seen_ids_write})


def update_package_durations(store: TableStore, rows: DataFrame) -> None:
    """Recompute durations of affected executions, since a start may arrive after its finish."""
    events_df = filter_package_rows(rows).where(
        "event IN ('start', 'end', 'fail') AND logged_at IS NOT NULL"
    )
    events_df = events_df.select("log_id", *EXECUTION, "event", "logged_at").distinct()
    scope = PartitionScope(store, _run_range_partition(store), rows)
    affected_keys_df = events_df.select(*EXECUTION)
    new_df = events_df.join(
        scope.read(PACKAGE_EVENTS, events_df.schema), "log_id", "left_anti"
    )
    store.write({PACKAGE_EVENTS: append(new_df, scope.piece)})
    durations_df = compute_package_durations(
        filter_scope(scope.read(PACKAGE_EVENTS), affected_keys_df)
    )
    existing_df = scope.read(PACKAGE_DURATIONS, durations_df.schema)
    scope.write(
        {PACKAGE_DURATIONS: replace_where(existing_df, durations_df, affected_keys_df)}
    )


def compute_package_durations(events_df: DataFrame) -> DataFrame:
    """Match each end or fail event to the latest preceding start within ``MAX_PACKAGE_DURATION``."""
    is_start = F.col("event") == "start"
    paired_df = with_preceding_totals(
        events_df,
        EXECUTION,
        block=epoch_hour(F.col("logged_at")),
        order_by=["logged_at", ~is_start],
        totals={"started_at": (F.max, F.when(is_start, F.col("logged_at")))},
    )
    is_recent = F.col("started_at") >= F.col("logged_at") - F.lit(MAX_PACKAGE_DURATION)
    started_at = F.when(is_recent, F.col("started_at"))
    return paired_df.where(~is_start).select(
        "log_id",
        *EXECUTION,
        "event",
        started_at.alias("started_at"),
        F.col("logged_at").alias("finished_at"),
        micros_between(started_at, F.col("logged_at")).alias("elapsed_micros"),
    )


def _run_range_partition(store: TableStore) -> Column:
    """Partition by run ID range. IDs increase over time, so a batch affects few partitions."""
    runs_per_partition = store.progress.setdefault(
        RUNS_PER_PIECE, DEFAULT_RUNS_PER_PIECE
    )
    return build_partition_name(F.expr(f"run_id DIV {runs_per_partition}"))


def _deduplicate_across_batches(
    scope: PartitionScope, rows: DataFrame
) -> tuple[DataFrame, TableWrite]:
    """Return the distinct rows not seen in earlier batches, and a write that records their IDs."""
    new_df = rows.distinct().join(
        scope.read(SEEN_IDS, "log_id bigint"), "log_id", "left_anti"
    )
    return new_df, append(new_df.select("log_id", "run_id"), scope.piece)
