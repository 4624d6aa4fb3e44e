"""Tests for moment-based linear models, against MLlib, brute force and row-level computation."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions import errors
from epitally.models import tuning
from epitally.models.features import LabelLeakError, assemble_features
from epitally.models.linear import (
    LINEAR_FEATURES,
    ElasticNetPenalty,
    fit_linear,
    fit_ridge_by_group,
    solve_elastic_net,
)
from epitally.models.moments import Moments, collect_moments_by_group, merge_moments
from epitally.operators.cleaning import LINEAR_RULE
from epitally.operators.sampling import with_fold
from epitally.plans import regression
from epitally.plans.shared_sql import LINEAR_ROWS
from epitally.sources.tables import read_table
from tests.support import query_to_pandas, root_mean_square


@pytest.fixture(scope="module")
def reports(spark, tiny_dir):
    return LINEAR_RULE.apply(read_table(spark, tiny_dir, "county_daily"))


def compute_moments(matrix):
    columns = tuple(map(str, range(matrix.shape[1])))
    covariance = np.cov(matrix.T, bias=True)
    return Moments(
        columns, len(matrix), matrix.mean(0), covariance, matrix.min(0), matrix.max(0)
    )


def objective(x, y, intercept, coefs, penalty):
    scaled_coefs = coefs * x.std(0)
    l1 = np.abs(scaled_coefs).sum()
    l2 = (scaled_coefs**2).sum() / (2 * y.std()) if y.std() else 0
    regularization = penalty.strength * (
        penalty.l1_share * l1 + (1 - penalty.l1_share) * l2
    )
    return ((intercept + x @ coefs - y) ** 2).mean() / 2 + regularization


def brute_force_min_objective(x, y, penalty):
    """Return the minimum elastic net objective over all combinations of coefficient signs."""
    z = (x - x.mean(0)) / x.std(0)
    l2_strength = penalty.strength * (1 - penalty.l1_share) / y.std()
    gram = z.T @ z / len(y) + l2_strength * np.eye(x.shape[1])
    label_cov = z.T @ y / len(y)
    losses = []
    for signs in map(np.array, product([-1, 0, 1], repeat=x.shape[1])):
        active, coefs = signs != 0, np.zeros(len(signs))
        rhs = label_cov - penalty.strength * penalty.l1_share * signs
        coefs[active] = (
            np.linalg.pinv(gram[np.ix_(active, active)])
            @ rhs[active]
            / x.std(0)[active]
        )
        losses.append(objective(x, y, y.mean() - x.mean(0) @ coefs, coefs, penalty))
    return min(losses)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10**6),
    noise_scale=st.sampled_from([0, 1e-4, 0.1, 10]),
    strength=st.sampled_from([0.001, 0.1, 3, 100]),
    l1_share=st.sampled_from([0, 0.2, 0.8, 1]),
)
def test_solver_minimizes_objective_with_collinear_features(
    seed, noise_scale, strength, l1_share
):
    rng = np.random.default_rng(seed)
    collinear_features = rng.normal(size=(40, 1)) * rng.normal(size=4)
    x = collinear_features + noise_scale * rng.normal(size=(40, 4))
    y = x @ rng.normal(size=4) * 5 + rng.normal(size=40)
    penalty = ElasticNetPenalty(strength, l1_share)
    model = solve_elastic_net(compute_moments(np.column_stack([x, y])), penalty)
    loss = objective(
        x, y, model.intercept, np.array([*model.coefficients.values()]), penalty
    )
    assert loss <= brute_force_min_objective(x, y, penalty) * (1 + 1e-7)


def test_merged_group_moments_match_full_dataset_moments(reports):
    columns = [*LINEAR_FEATURES, "confirmed"]
    merged = merge_moments(
        collect_moments_by_group(reports, F.dayofweek("received_at"), columns).values()
    )
    expected = compute_moments(reports.select(columns).toPandas().to_numpy())
    assert merged.count == expected.count
    assert np.allclose(merged.mean, expected.mean) and np.allclose(
        merged.covariance, expected.covariance
    )


@pytest.mark.parametrize(
    "penalty",
    [ElasticNetPenalty(), ElasticNetPenalty(0.1, 0.8), ElasticNetPenalty(200, 0.5)],
)
def test_coefficients_match_mllib(reports, penalty):
    model = fit_linear(reports, LINEAR_FEATURES, "confirmed", penalty)
    mllib_model = LinearRegression(
        labelCol="confirmed",
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_share,
        tol=1e-14,
    ).fit(assemble_features(reports, LINEAR_FEATURES))
    assert model.intercept == pytest.approx(mllib_model.intercept, rel=1e-5)
    assert [*model.coefficients.values()] == pytest.approx(
        list(mllib_model.coefficients), rel=1e-5
    )


def test_metrics_match_mllib(reports):
    scored_df = fit_linear(reports, LINEAR_FEATURES, "confirmed").transform(reports)
    evaluators = [
        RegressionEvaluator(labelCol="confirmed", metricName=m) for m in ("rmse", "r2")
    ]
    metrics = scored_df.agg(errors.rmse("confirmed"), errors.r2("confirmed")).first()
    assert list(metrics) == pytest.approx(
        [evaluator.evaluate(scored_df) for evaluator in evaluators]
    )


def test_cross_validation_matches_mllib_on_same_folds(reports):
    grid = [
        ElasticNetPenalty(300, 0.8),
        ElasticNetPenalty(1, 0.5),
        ElasticNetPenalty(50, 0.2),
    ]
    cv_result = tuning.tune_linear(
        reports, LINEAR_FEATURES, "confirmed", grid=grid, folds=3
    )
    lr = LinearRegression(labelCol="confirmed", tol=1e-14)
    mllib_cv_model = CrossValidator(
        estimator=lr,
        estimatorParamMaps=[{lr.regParam: a, lr.elasticNetParam: b} for a, b in grid],
        evaluator=RegressionEvaluator(labelCol="confirmed"),
        numFolds=3,
        foldCol="fold",
    ).fit(with_fold(assemble_features(reports, LINEAR_FEATURES), "report_id", 3))
    assert [
        row.mean_rmse for row in cv_result.scores.where("fold = 0").collect()
    ] == pytest.approx(mllib_cv_model.avgMetrics)
    assert cv_result.penalty == grid[np.argmin(mllib_cv_model.avgMetrics)]
    refit_coefs = [*cv_result.model.coefficients.values()]
    assert refit_coefs == pytest.approx(
        list(mllib_cv_model.bestModel.coefficients), rel=1e-5
    )


def test_rmse_retains_precision_for_near_perfect_fit(spark):
    x = np.random.default_rng(2).integers(0, 10**5, 3000).astype(float)
    df = create_small_dataframe(
        spark, [(None, v, 37 * v) for v in x], "state string, x double, y double"
    )
    expected_rmse = root_mean_square(
        (37 * x - 37 * x.mean()) * 0.1 / (37 * x.std() + 0.1)
    )
    overall_df = tuning.coefficient_table(df, ["x"], "y", [ElasticNetPenalty()])
    assert overall_df.first().rmse == pytest.approx(expected_rmse, rel=1e-6)
    by_state_df = fit_ridge_by_group(df, ["state"], "x", "y")
    assert by_state_df.first().rmse == pytest.approx(expected_rmse, rel=1e-6)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_elastic_net_grid_reports_minimum_objective_per_penalty(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    matrix = query_to_pandas(
        data_dir, f"SELECT deaths, lat, lon, confirmed FROM {LINEAR_ROWS}"
    ).to_numpy(float)
    x, y = matrix[:, :3], matrix[:, 3]
    fits = regression.elastic_net_grid(spark, data_dir).collect()
    assert [fit[:3] for fit in fits] == [
        (*penalty, len(y)) for penalty in tuning.PENALTY_GRID
    ]
    for fit, penalty in zip(fits, tuning.PENALTY_GRID):
        coefs = np.array([fit.coef_deaths, fit.coef_lat, fit.coef_lon])
        assert fit.objective == pytest.approx(
            objective(x, y, fit.intercept, coefs, penalty)
        )
        assert fit.objective == pytest.approx(
            brute_force_min_objective(x, y, penalty), rel=1e-9
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_cross_validation_uses_same_folds_for_all_penalties(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels = query_to_pandas(data_dir, f"SELECT confirmed FROM {LINEAR_ROWS}").confirmed
    scores = regression.linear_cross_validation(spark, data_dir).toPandas()
    by_penalty = scores.groupby(["penalty", "l1_share"])
    assert len(scores) == 45 and (scores.groupby("fold").n_fold.nunique() == 1).all()
    assert (by_penalty.n_fold.sum() == len(labels)).all() and (
        scores.n_rows == len(labels)
    ).all()
    assert np.allclose(by_penalty.fold_rmse.transform("mean"), scores.mean_rmse)
    assert list(scores[scores.is_best].mean_rmse) == [scores.mean_rmse.min()] * 5
    assert scores.mean_rmse.max() < labels.std()


def test_cross_validation_breaks_ties_by_strongest_regularization(spark, uniform_dir):
    best_rows = (
        regression.linear_cross_validation(spark, uniform_dir)
        .where("is_best")
        .collect()
    )
    assert {(row.penalty, row.l1_share, row.mean_rmse) for row in best_rows} == {
        (0.1, 0.8, 0.0)
    }


def test_insufficient_training_rows_yield_null_rmse_or_predictions(reports):
    single_row_result = tuning.tune_linear(
        reports.limit(1), LINEAR_FEATURES, "confirmed"
    )
    assert {row.fold_rmse for row in single_row_result.scores.collect()} == {None}
    assert single_row_result.model.intercept == reports.first().confirmed
    empty_model = fit_linear(reports.limit(0), LINEAR_FEATURES, "confirmed")
    assert empty_model.transform(reports).first().prediction is None


@pytest.mark.parametrize("fit", [fit_linear, tuning.tune_linear])
def test_label_used_as_feature_raises_label_leak_error(reports, fit):
    with pytest.raises(LabelLeakError):
        fit(reports, ["deaths", "Confirmed"], "confirmed")
