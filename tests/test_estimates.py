"""Tests that approximate and sampling queries stay within their documented error bounds."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from epitally.operators.places import approx_count_locations
from epitally.plans import counties, evaluation, features
from epitally.plans.shared_sql import COMPARISON_ROWS, FINITE_PREDICTIONS
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    query_to_pandas,
    r_squared,
    root_mean_square,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "values", "percents"),
    [
        (
            evaluation.residual_quantiles_approx,
            f"SELECT model, list(residual) FROM {FINITE_PREDICTIONS} GROUP BY model",
            (5, 25, 50, 75, 95),
        ),
        (
            counties.state_case_quantiles_approx,
            "SELECT state, list(confirmed) FROM county_daily WHERE confirmed >= 0 GROUP BY state",
            (50, 90, 99),
        ),
    ],
    ids=["residuals", "case counts"],
)
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, query, values, percents
):
    groups = {
        key: np.sort(group_values)
        for key, group_values in connect_duckdb(data_dir).sql(values).fetchall()
    }
    rows = query(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (g, p) for g in groups for p in percents
    )
    for key, pct, n_rows, value in rows:
        start, end = (
            np.searchsorted(groups[key], value, side) for side in ("left", "right")
        )
        rank_tolerance = 0.001 * n_rows + 1
        assert n_rows == len(groups[key]) and start < end
        assert start + 1 - rank_tolerance <= n_rows * pct / 100 <= end + rank_tolerance


def test_low_cardinality_location_counts_are_exact(spark, data_dir):
    exact_sql = """
        SELECT if(grouping(country) = 1, 'world', 'country'), country, count(*),
               count(DISTINCT state), count(DISTINCT county), count(DISTINCT (state, county))
        FROM county_daily WHERE state IS NOT NULL AND county IS NOT NULL
        GROUP BY ROLLUP (country)"""
    expected = connect_duckdb(data_dir).sql(exact_sql).fetchall()
    assert_rows_equal(counties.category_counts_approx(spark, data_dir), expected)


def test_high_cardinality_location_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    locations_df = spark.range(200_000).select(
        F.lit("Alba").alias("country"),
        F.floor(F.col("id") / 4).cast("string").alias("state"),
        F.col("id").cast("string").alias("county"),
    )
    counts_df = approx_count_locations(locations_df.coalesce(1)).drop("n_rows")
    assert counts_df.first()[2:] == pytest.approx((50_000, 200_000, 200_000), rel=0.03)
    assert_rows_equal(
        approx_count_locations(locations_df.union(locations_df).repartition(5)).drop(
            "n_rows"
        ),
        counts_df,
    )


def test_train_test_split_preserves_rows_and_holds_out_20_percent_per_state(
    spark, data_dir
):
    split_df = features.train_test_split(spark, data_dir)
    expected_sql = f"SELECT report_id, state, confirmed FROM {COMPARISON_ROWS}"
    assert_rows_equal(
        split_df.drop("side"), connect_duckdb(data_dir).sql(expected_sql).fetchall()
    )
    reports_pdf = split_df.distinct().toPandas()
    assert reports_pdf.report_id.is_unique
    for _, state_pdf in reports_pdf.groupby("state"):
        assert (
            abs((state_pdf.side == "test").mean() - 0.2) <= 2.5 / len(state_pdf) ** 0.5
        )


def test_scatter_sample_is_representative_and_reports_sample_metrics(spark, data_dir):
    points_pdf = evaluation.scatter_sample(spark, data_dir).toPandas()
    population_pdf = query_to_pandas(data_dir, f"FROM {FINITE_PREDICTIONS}")
    assert set(points_pdf.model) == set(population_pdf.model)
    for model, model_pdf in population_pdf.groupby("model"):
        sample_pdf = points_pdf[points_pdf.model == model]
        assert sorted(sample_pdf.draw) == list(range(1, min(500, len(model_pdf)) + 1))
        assert Counter(zip(sample_pdf.row_id, sample_pdf.prediction)) <= Counter(
            zip(model_pdf.row_id, model_pdf.prediction)
        )
        for threshold in model_pdf.actual.quantile([0.1, 0.5, 0.9]):
            expected_fraction = (model_pdf.actual <= threshold).mean()
            assert (sample_pdf.actual <= threshold).mean() == pytest.approx(
                expected_fraction, abs=0.1
            )
        expected_metrics = [
            len(model_pdf),
            root_mean_square(sample_pdf.prediction - sample_pdf.actual),
            r_squared(sample_pdf.actual, sample_pdf.prediction),
            max(sample_pdf.actual.max(), sample_pdf.prediction.max()),
        ]
        assert np.allclose(
            sample_pdf[["n_rows", "sample_rmse", "sample_r2", "line_end"]],
            expected_metrics,
        )
