"""Run log audits for row count anomalies and conflicting concurrent runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import epoch_hour, stack_rows
from tablesync.operators.joins import fan_out, look_up
from tablesync.operators.ordering import with_preceding_values, with_preceding_totals
from tablesync.plans.logs.runs import PACKAGE, RUN, filter_package_rows, run_spans
from tablesync.sources.scratch import materialize


def row_count_anomalies(
    log: DataFrame, window_size: int = 10, min_history: int = 5, factor: int = 10
) -> DataFrame:
    """Find executions whose row count is more than ``factor`` times above or below the baseline.

    The baseline is the rolling median of up to ``window_size`` preceding executions of the same
    package. Executions with fewer than ``min_history`` of these are skipped.
    """
    output_cols = ["log_id", *PACKAGE, "logged_at", "row_count"]
    end_events = (
        filter_package_rows(log)
        .where("event = 'end'")
        .select(*output_cols)
        .dropna()
        .distinct()
    )
    median = (
        "(double(recent[(size(recent) - 1) DIV 2]) + recent[size(recent) DIV 2]) / 2"
    )
    actual = F.col("row_count").cast("double")
    baseline = F.col("usual_rows")
    anomaly_type = F.when(actual > factor * baseline, "spike").when(
        factor * actual < baseline, "drop"
    )
    order_cols = ["logged_at", "log_id"]
    return (
        with_preceding_values(
            end_events, PACKAGE, order_cols, "row_count", window_size, "recent"
        )
        .withColumn("recent", F.sort_array("recent"))
        .withColumn(
            "usual_rows", F.when(F.size("recent") >= min_history, F.expr(median))
        )
        .select(*output_cols, "usual_rows", anomaly_type.alias("kind"))
        .where("kind IS NOT NULL")
    )


def find_conflicting_runs(log: DataFrame, conflict_pairs: DataFrame) -> DataFrame:
    """Find runs that started while a run of a conflicting project was in progress.

    ``conflict_pairs`` holds distinct (``project_id``, ``listed_id``) pairs. A sweep line avoids a
    self-join on runs: projects with the same set of conflicting projects share a timeline, where
    running aggregates over the conflicting runs' start and end events give the number of active
    runs at any point and the one that ends last.
    """
    spans = materialize(run_spans(log))
    roles = materialize(_timeline_roles(conflict_pairs))
    timeline_runs = fan_out(spans, roles, ["project_id"])
    timeline_runs = materialize(
        timeline_runs.withColumn("blocks", F.expr("blocks AND started_at < ended_at"))
    )
    # ``kind`` sorts in this order, so a 'question' event sees all starts and ends at its timestamp.
    events = stack_rows(
        {"kind": "'end'", "applies": "blocks", "moment": "ended_at", "change": "-1"},
        {"kind": "'open'", "applies": "blocks", "moment": "started_at", "change": "1"},
        {
            "kind": "'question'",
            "applies": "is_audited",
            "moment": "started_at",
            "change": "0",
        },
    )
    run = F.struct("ended_at", *RUN).alias("run")
    timeline = timeline_runs.select("timeline", "is_audited", run, events)
    running_totals = with_preceding_totals(
        timeline.where("applies"),
        keys=["timeline"],
        block=epoch_hour(F.col("moment")),
        order_by=["moment", "kind", "run"],
        totals={
            "open_runs": (F.sum, F.col("change")),
            "ends_last": (F.max, F.when(F.col("kind") == "open", F.col("run"))),
        },
    )
    # A run on its own timeline must not count as blocking itself. If it has the latest end time,
    # the second latest is the value of ``ends_last`` just before its 'open' event.
    return (
        running_totals.where("is_audited AND kind != 'end'")
        .groupBy(*[f"run.{name}" for name in RUN], F.col("moment").alias("started_at"))
        .agg(
            F.expr("sum(if(kind = 'question', open_runs, -1)) AS blocking_runs"),
            F.expr("max(if(ends_last != run, ends_last.ended_at, NULL)) AS clear_at"),
        )
        .where("blocking_runs > 0")
    )


def _timeline_roles(conflict_pairs: DataFrame) -> DataFrame:
    """Return one row per timeline and project, with ``blocks`` and ``is_audited`` flags.

    A timeline is keyed by a 128-bit fingerprint of a set of conflicting projects. ``blocks`` marks
    the members of that set, and ``is_audited`` marks the projects that list exactly that set.
    """
    fingerprint = (
        "struct(bit_xor(xxhash64(listed_id)), bit_xor(xxhash64(listed_id, listed_id)))"
    )
    timelines = conflict_pairs.groupBy("project_id").agg(
        F.expr(fingerprint).alias("timeline")
    )
    roles = stack_rows(
        {"project_id": "project_id", "blocks": "false"},
        {"project_id": "listed_id", "blocks": "true"},
    )
    return (
        look_up(conflict_pairs, timelines, ["project_id"])
        .select("timeline", roles)
        .groupBy("timeline", "project_id")
        .agg(
            F.bool_or("blocks").alias("blocks"),
            (~F.bool_and("blocks")).alias("is_audited"),
        )
    )
