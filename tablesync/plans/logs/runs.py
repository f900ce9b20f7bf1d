"""Aggregate the run log into run summaries, package statistics and project statuses."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import MICROS_PER_SECOND, micros_between, timestamp
from tablesync.operators.joins import look_up
from tablesync.operators.ordering import exact_medians
from tablesync.sources.scratch import materialize

RUN = ["project_id", "run_id"]
PACKAGE = ["project_id", "package_name"]
EXECUTION = [*RUN, "package_name"]

# Run statuses, in order of precedence.
FAILED = "failed"
SUCCEEDED = "succeeded"
UNFINISHED = "unfinished"

QUANTILES = {"p50_micros": 0.5, "p90_micros": 0.9, "p99_micros": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def is_run_end() -> Column:
    """Return a predicate that matches run end events."""
    return (F.col("log_type") == "run") & (F.col("event") == "end")


def filter_package_rows(log: DataFrame) -> DataFrame:
    """Return package log rows with a non-null package name."""
    return log.where("log_type = 'package' AND package_name IS NOT NULL")


def run_summaries(log: DataFrame) -> DataFrame:
    """Return each run's start, end, elapsed time, status, affected row count and log row count."""
    deduped = log.select(
        "log_id", *RUN, "log_type", "event", "logged_at", "row_count"
    ).distinct()
    return combine_summaries(row_summaries(deduped))


def run_spans(log: DataFrame) -> DataFrame:
    """Return the start, end and status of each timestamped run. No deduplication is needed."""
    spans = combine_summaries(row_summaries(log)).drop("rows_affected", "log_rows")
    return spans.where("started_at IS NOT NULL")


def row_summaries(log: DataFrame) -> DataFrame:
    """Convert each log row to a partial run summary that covers only that row."""
    status = F.when(F.col("event") == "fail", FAILED).when(is_run_end(), SUCCEEDED)
    return log.select(
        *RUN,
        F.col("logged_at").alias("started_at"),
        F.col("logged_at").alias("ended_at"),
        status.otherwise(UNFINISHED).alias("status"),
        F.coalesce("row_count", F.lit(0)).alias("rows_affected"),
        F.lit(1).alias("log_rows"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of different rows of the same runs, in any order."""
    status = F.col("status")
    # Aggregating booleans instead of strings keeps this a hash aggregation, which avoids a sort.
    run_status = F.when(F.bool_or(status == FAILED), FAILED)
    run_status = run_status.when(F.bool_or(status == SUCCEEDED), SUCCEEDED).otherwise(
        UNFINISHED
    )
    return summaries.groupBy(*RUN).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        micros_between(F.min("started_at"), F.max("ended_at")).alias("elapsed_micros"),
        run_status.alias("status"),
        F.sum("rows_affected").alias("rows_affected"),
        F.sum("log_rows").alias("log_rows"),
    )


def executions(log: DataFrame) -> DataFrame:
    """Return each package execution's start, duration, size, affected row count and failure flag.

    ``seconds`` is the time from the first start event to the last end event. It is null if either
    timestamp is missing or the difference is negative.
    """
    event = F.col("event")
    started_at = F.min(F.when(event == "start", F.col("logged_at")))
    micros = micros_between(
        started_at, F.max(F.when(event == "end", F.col("logged_at")))
    )
    return (
        filter_package_rows(log)
        .select("log_id", *EXECUTION, "event", "logged_at", "row_count")
        .distinct()
        .groupBy(*EXECUTION)
        .agg(
            started_at.alias("started_at"),
            F.when(micros >= 0, micros / MICROS_PER_SECOND).alias("seconds"),
            F.max("row_count").alias("size"),
            F.sum(F.when(event == "end", F.col("row_count"))).alias("rows_affected"),
            (F.count_if(event == "fail") > 0).alias("failed"),
        )
    )


def package_statistics(log: DataFrame) -> DataFrame:
    """Return execution, failure and affected row counts and duration statistics per package."""
    executions_df = materialize(executions(log).drop("started_at", "size"))
    totals = executions_df.groupBy(*PACKAGE).agg(
        F.count("*").alias("executions"),
        F.count_if("failed").alias("failures"),
        F.coalesce(F.sum("rows_affected"), F.lit(0)).alias("rows_affected"),
        F.max("seconds").alias("max_seconds"),
    )
    durations = executions_df.select(*EXECUTION, "seconds")
    medians = exact_medians(durations, PACKAGE, "seconds", "median_seconds")
    return totals.join(medians, PACKAGE, "left").select(
        *PACKAGE,
        "executions",
        "failures",
        "rows_affected",
        "median_seconds",
        "max_seconds",
    )


def project_statuses(
    projects: DataFrame,
    log: DataFrame,
    as_of: datetime,
    overdue_after: timedelta = timedelta(7),
) -> DataFrame:
    """Return each project's last status and last success before ``as_of``, and its overdue flag."""
    status = F.col("status")
    sort_key = F.struct("started_at", "run_id")
    runs = run_spans(log).where(F.col("started_at") < timestamp(as_of))
    successes = runs.where(status == SUCCEEDED).groupBy("project_id")
    failed_since_success = (status == FAILED) & (
        F.isnull("success") | (sort_key > F.col("success"))
    )
    statuses = (
        look_up(
            runs,
            successes.agg(F.max(sort_key).alias("success")),
            ["project_id"],
            "left",
        )
        .groupBy("project_id")
        .agg(
            F.count("*").alias("runs"),
            F.max_by(status, sort_key).alias("last_status"),
            F.max("success.started_at").alias("last_success_at"),
            F.count_if(failed_since_success).alias("failures_since"),
        )
    )
    return (
        projects.select("project_id")
        .join(statuses, "project_id", "left")
        .withColumn(
            "overdue", F.col("last_success_at") < timestamp(as_of - overdue_after)
        )
        .fillna({"runs": 0, "failures_since": 0, "overdue": True})
    )


def run_time_quantiles(log: DataFrame) -> DataFrame:
    """Return approximate median and tail durations per project, for runs with an end event."""
    durations = log.where("logged_at IS NOT NULL").groupBy(*RUN)
    durations = durations.agg(
        micros_between(F.min("logged_at"), F.max("logged_at")).alias("micros"),
        F.bool_or(is_run_end()).alias("ended"),
    )
    estimates = F.percentile_approx(
        "micros", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantiles = [estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    by_project = durations.where("ended").groupBy("project_id")
    return by_project.agg(F.count("*").alias("runs"), *quantiles)
