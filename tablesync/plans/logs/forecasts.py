"""Duration and failure risk models, trained on earlier runs and evaluated on later ones.

Both are fitted in closed form from per-group sums, so training is a fixed number of aggregations.
Per-group parameters are stored in a table, and global parameters in the store's progress metadata.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesync.functions.values import timestamp
from tablesync.plans.logs.runs import (
    EXECUTION,
    FAILED,
    PACKAGE,
    RUN,
    executions,
    run_spans,
)
from tablesync.sources.scratch import materialize
from tablesync.sources.store import TableStore

logger = logging.getLogger(__name__)

TIME_MODEL = "package_time_model"
TIME_PREDICTIONS = "package_time_predictions"
RISK_MODEL = "failure_risk_model"
RISK_PREDICTIONS = "failure_risk_predictions"
HELD_OUT_ERROR = "held-out error"

# Candidate prior weights, in runs, for smoothing a project's failure rate towards the global rate.
_PRIOR_WEIGHTS = (0.5, 1, 2, 3, 5, 8, 13, 20, 50, 100)
_ERROR_TOLERANCE = 0.01


def fit_time_model(store: TableStore, train_df: DataFrame) -> None:
    """Fit and save a power-law duration model with per-package intercepts and a shared exponent.

    This is a within-package regression of log duration on log size. Empty loads take about the
    same short time for every package, so they are modeled by a single separate parameter.
    """
    log_time = F.log1p("seconds")
    log_size = _log_of_size()
    is_empty = F.col("size") <= 0
    nonempty_log_time = F.when(log_size.isNotNull(), log_time)
    package_params = train_df.groupBy(*PACKAGE).agg(
        F.avg(log_size).alias("mean_size"),
        F.coalesce(
            F.avg(nonempty_log_time), F.avg(F.when(F.isnull("size"), log_time))
        ).alias("mean_time"),
        F.regr_sxx(log_time, log_size).alias("size_spread"),
        F.regr_sxy(log_time, log_size).alias("joint_spread"),
        F.avg(F.when(is_empty, log_time)).alias("empty_time"),
    )
    with store.atomically():
        _, store.progress[TIME_MODEL] = store.save_measured(
            TIME_MODEL,
            package_params,
            exponent=F.try_divide(F.sum("joint_spread"), F.sum("size_spread")),
            empty_time=F.avg("empty_time"),
            mean_time=F.avg("mean_time"),
            mean_size=F.avg("mean_size"),
        )


def predict_seconds(store: TableStore, loads: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` from package and ``size``; unseen packages use the global means."""
    params = store.progress[TIME_MODEL]
    global_params = {
        name: F.lit(value).cast("double") for name, value in params.items()
    }
    centered_log_size = _log_of_size() - F.coalesce(
        "mean_size", global_params["mean_size"]
    )
    baseline = F.coalesce("mean_time", global_params["mean_time"], F.lit(0.0))
    log_time = F.coalesce(
        F.when(F.col("size") <= 0, global_params["empty_time"]),
        baseline + global_params["exponent"] * centered_log_size,
        baseline,
    )
    # An exponent fitted on very little data can be extreme, so clamp to keep the result finite.
    seconds = F.expm1(F.greatest(F.lit(0.0), F.least(log_time, F.lit(30.0))))
    joined = loads.join(store.read(TIME_MODEL), PACKAGE, "left")
    return joined.select(*loads.columns, seconds.alias("predicted_seconds"))


def evaluate_time_model(
    store: TableStore, log: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on executions that started before ``cutoff`` and predict durations for the rest.

    The metric is the mean absolute error of ``log1p(seconds)``.
    """
    durations = (
        executions(log).where("seconds IS NOT NULL").drop("rows_affected", "failed")
    )
    train_df, test_df = _train_test_split(materialize(durations), cutoff)
    fit_time_model(store, train_df)
    predictions = predict_seconds(store, test_df).selectExpr(
        *EXECUTION, "seconds AS actual_seconds", "predicted_seconds"
    )
    error = F.abs(F.log1p("predicted_seconds") - F.log1p("actual_seconds"))
    return _save_with_error(store, TIME_PREDICTIONS, predictions, error)


def fit_risk_model(store: TableStore, runs: DataFrame) -> None:
    """Fit and save per-project failure rates, smoothed towards the global rate.

    Projects with fewer runs are smoothed more. Uses the largest prior weight whose leave-one-out
    error is close to the minimum, since picking the exact minimum would overfit the training runs.
    """
    counts = runs.groupBy("project_id").agg(
        F.count("*").alias("runs"), F.count_if("failed").alias("failures")
    )
    with store.atomically():
        global_rate = F.coalesce(
            F.try_divide(F.sum("failures"), F.sum("runs")), F.lit(0.0)
        )
        counts, prior = store.save_measured(RISK_MODEL, counts, share=global_rate)

        def loo_error(weight: float) -> Column:
            other_runs = F.col("runs") - 1
            failures = F.col("failures")
            risk_if_failed = _smoothed_failure_rate(
                failures - 1, other_runs, prior["share"], weight
            )
            risk_if_ok = _smoothed_failure_rate(
                failures, other_runs, prior["share"], weight
            )
            return F.sum(
                failures * (1 - risk_if_failed) ** 2
                + (F.col("runs") - failures) * risk_if_ok**2
            )

        errors = [
            error or 0 for error in counts.agg(*map(loo_error, _PRIOR_WEIGHTS)).first()
        ]
        error_threshold = min(errors) * (1 + _ERROR_TOLERANCE)
        weight = max(
            w for w, error in zip(_PRIOR_WEIGHTS, errors) if error <= error_threshold
        )
        store.progress[RISK_MODEL] = {**prior, "weight": weight}


def predict_risk(store: TableStore, runs: DataFrame) -> DataFrame:
    """Add ``risk``, each run's predicted failure probability based on its project."""
    counts = store.read(RISK_MODEL)
    joined = runs.join(counts, "project_id", "left").fillna({"runs": 0, "failures": 0})
    risk = _smoothed_failure_rate(
        F.col("failures"), F.col("runs"), **store.progress[RISK_MODEL]
    )
    return joined.select(*runs.columns, risk.alias("risk"))


def evaluate_risk_model(
    store: TableStore, log: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on runs that started before ``cutoff`` and evaluate on the rest by Brier score."""
    runs = run_spans(log).select(
        *RUN, "started_at", (F.col("status") == FAILED).alias("failed")
    )
    train_df, test_df = _train_test_split(materialize(runs), cutoff)
    fit_risk_model(store, train_df)
    predictions = predict_risk(store, test_df.drop("started_at"))
    error = (F.col("risk") - F.col("failed").cast("double")) ** 2
    return _save_with_error(store, RISK_PREDICTIONS, predictions, error)


def _log_of_size() -> Column:
    return F.when(F.col("size") > 0, F.log("size"))


def _smoothed_failure_rate(
    failures: Column, runs: Column, share: float, weight: float
) -> Column:
    return (failures + weight * share) / (runs + weight)


def _train_test_split(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    is_training = F.col("started_at") < timestamp(cutoff)
    return df.where(is_training), df.where(~is_training)


def _save_with_error(
    store: TableStore, table: str, df: DataFrame, error: Column
) -> DataFrame:
    with store.atomically():
        saved_df, metrics = store.save_measured(table, df, error=F.avg(error))
        store.progress[table] = {HELD_OUT_ERROR: metrics["error"]}
    logger.info("%s: %s", table, store.progress[table])
    return saved_df
