"""Test approximate query error bounds and compare models with baselines on held-out data."""

import math
from collections import defaultdict
from statistics import mean

import pytest

from tablesync.plans.catalog import queries as catalog
from tablesync.plans.catalog import sql as catalog_sql
from tablesync.plans.logs import forecasts
from tablesync.plans.logs import queries as logs
from tablesync.plans.logs import sql as logs_sql
from tablesync.sources.store import TableStore
from tablesync.sources.tables import read_table
from tests.support import row_multiset, run_sql

MODELS = {
    "times": (logs.package_time_model, logs_sql.TIMES_BY_MEDIAN),
    "risks": (logs.run_failure_risk, logs_sql.RISKS_BY_FIXED_PRIOR),
    "types": (catalog.column_type_suggestion, catalog_sql.TYPES_BY_NAME_ENDING),
}


def mean_errors(spark, data_dir, model_name, error_fn):
    """Return the mean errors of the model and its baseline.

    The last two columns of each result must be the label and the prediction.
    """
    query, baseline = MODELS[model_name]
    results = (query(spark, str(data_dir)).toArrow(), run_sql(str(data_dir), baseline))
    return [
        mean(map(error_fn, result[-2].to_pylist(), result[-1].to_pylist()))
        for result in results
    ]


def test_catalog_sizes_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    estimates = {
        row[0]: row[1:]
        for row in catalog.approx_catalog_size(spark, data_dir).collect()
    }
    exact = {
        row[0]: row[1:]
        for row in row_multiset(run_sql(data_dir, catalog_sql.EXACT_CATALOG_SIZE))
    }
    assert estimates == {
        server: pytest.approx(sizes, rel=0.05) for server, sizes in exact.items()
    }


def test_small_catalog_sizes_are_exact(spark, odd_dir):
    exact = run_sql(odd_dir, catalog_sql.EXACT_CATALOG_SIZE)
    assert row_multiset(catalog.approx_catalog_size(spark, odd_dir)) == row_multiset(
        exact
    )


def test_run_time_quantiles_are_within_one_percent_by_rank(spark, data_dir):
    durations = defaultdict(list)
    for project, micros in row_multiset(
        run_sql(data_dir, logs_sql.RUN_DURATIONS)
    ).elements():
        durations[project].append(micros)
    estimates = logs.approx_run_time_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in estimates} == {
        (key, len(values)) for key, values in durations.items()
    }
    for project, run_count, *quantiles in estimates:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations[project]
            assert (
                sum(micros <= estimate for micros in durations[project])
                >= (probability - 0.01) * run_count
            )
            assert (
                sum(micros < estimate for micros in durations[project])
                <= (probability + 0.01) * run_count
            )


@pytest.mark.parametrize(("query", "baseline"), MODELS.values(), ids=MODELS)
def test_every_held_out_row_gets_a_prediction(spark, odd_dir, query, baseline):
    result = query(spark, odd_dir).dropna()
    expected = run_sql(odd_dir, baseline)
    prediction_col = expected.column_names[-1]
    assert row_multiset(result.drop(prediction_col)) == row_multiset(
        expected.drop_columns(prediction_col)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_time_model_outperforms_package_median_baseline(spark, data_root, scale):
    model_error, baseline_error = mean_errors(
        spark,
        data_root / scale,
        "times",
        lambda a, b: abs(math.log1p(a) - math.log1p(b)),
    )
    assert model_error < baseline_error


def test_risk_model_matches_fixed_prior_baseline(spark, data_root):
    model_error, baseline_error = mean_errors(
        spark, data_root / "sf0.1", "risks", lambda a, b: (a - b) ** 2
    )
    assert model_error <= 1.03 * baseline_error


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_type_suggestions_match_name_suffix_baseline(spark, data_root, scale):
    model_error, baseline_error = mean_errors(
        spark, data_root / scale, "types", lambda a, b: a != b
    )
    assert model_error <= baseline_error + 0.02


def test_persisted_model_predicts_after_restart(spark, sample_dir, store):
    run_log_df = read_table(spark, sample_dir, "run_log")
    scored_df = forecasts.evaluate_risk_model(store, run_log_df, logs.TRAINING_CUTOFF)
    reopened_store = TableStore(spark, store.root)
    assert row_multiset(
        forecasts.predict_risk(reopened_store, scored_df.drop("risk"))
    ) == row_multiset(scored_df)
    reported_error = reopened_store.progress[forecasts.RISK_PREDICTIONS][
        forecasts.HELD_OUT_ERROR
    ]
    assert reported_error == pytest.approx(
        mean((row.risk - row.failed) ** 2 for row in scored_df.collect())
    )
