"""Tests for gradient boosting on rows pre-aggregated by bin, compared with MLlib on raw rows."""

import re
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions.errors import r2
from epitally.jobs import hotspot_model
from epitally.models import trees
from epitally.models.bins import compute_bin_edges
from epitally.models.features import assemble_features, scaled
from epitally.models.hotspot import HotspotSettings, fit_encoder, fit_hotspot_model
from epitally.models.trees import TreeModel, fit_boosted
from tests.support import assert_rows_equal


@pytest.fixture
def always_summed(monkeypatch):
    monkeypatch.setattr(trees, "MAX_UNSUMMED_ROWS", 0)


@pytest.fixture
def examples_per_fit():
    row_counts, original_fit = [], GBTRegressor.fit

    def counting_fit(estimator, train_df):
        row_counts.append(train_df.count())
        return original_fit(estimator, train_df)

    with mock.patch.object(GBTRegressor, "fit", counting_fit):
        yield row_counts


def test_large_input_is_aggregated_by_bin_before_fitting(spark, examples_per_fit):
    df = spark.range(1_200_000).selectExpr("id AS x", "id AS y")
    model = fit_boosted(df, ["x"], "y", trees=1)
    assert examples_per_fit == [32]
    expected = [(37_500 * n + 18_749.5, 37_500) for n in range(32)]
    assert_rows_equal(model.transform(df).groupBy("prediction").count(), expected)


@pytest.mark.usefixtures("always_summed")
def test_aggregated_fit_matches_mllib_on_raw_rows(spark):
    rng = np.random.default_rng(7)
    uniform = rng.random(6000)
    skewed = np.floor(rng.pareto(0.8, 6000))
    labels = np.sin(9 * uniform) + np.log1p(skewed) + rng.normal(0, 0.3, 6000)
    values = np.column_stack([uniform, skewed, np.ones(6000), labels]).tolist()
    df = create_small_dataframe(spark, values, "a double, b double, c double, y double")
    features = [*"abc"]
    model = fit_boosted(df, features, "y", trees=4, depth=3)
    assembled_df = assemble_features(df, features)
    mllib_model = GBTRegressor(labelCol="y", maxIter=4, maxDepth=3).fit(assembled_df)
    assert_rows_equal(
        model.transform(df), mllib_model.transform(assembled_df).drop("features")
    )
    assert model.importances() == pytest.approx(
        list(mllib_model.featureImportances.toArray())
    )
    expected_rmse = np.sqrt(mllib_model.evaluateEachIteration(assembled_df, "squared"))
    assert model.staged_rmse(df, "y") == pytest.approx(list(expected_rmse))


@pytest.mark.usefixtures("always_summed")
def test_frequent_value_keeps_its_bin_when_aggregated_to_one_row(spark):
    grid = ["id % 32 AS b", "id DIV 32 % 32 AS c", "id DIV 1024 AS d"]
    distinct_df = spark.range(32**3).selectExpr("0 AS a", *grid)
    duplicated_df = spark.range(7000).selectExpr("id % 7 + 1", "0", "0", "0")
    df = distinct_df.union(duplicated_df).withColumn("y", F.col("a"))
    model = fit_boosted(df, [*"abcd"], "y", trees=1)
    assert (
        len(set(re.findall(r"feature 0 <= (\S+)", model.ensemble.toDebugString))) == 7
    )


def test_bin_edges_count_duplicates_across_value_ranges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(1000).selectExpr(
        "id AS even", "greatest(id, 599) AS skewed", "1 AS flat"
    )
    expected = {
        "even": [249.5, 499.5, 749.5],
        "skewed": [599.5, 600.5, 749.5],
        "flat": [],
    }
    assert compute_bin_edges(df, df.columns, 4) == expected


def test_save_and_load_preserve_bins_for_large_input(spark, examples_per_fit, tmp_path):
    df = spark.range(1_200_000).selectExpr("id / 7 AS x", "1 AS flat", "id AS y")
    model = fit_boosted(df, ["x", "flat"], "y", trees=1)
    model.save(spark, str(tmp_path))
    loaded_model = TreeModel.load(spark, str(tmp_path))
    sample_df = df.where("y % 999 = 0")
    assert_rows_equal(loaded_model.transform(sample_df), model.transform(sample_df))
    assert loaded_model.staged_rmse(sample_df, "y") == pytest.approx(
        model.staged_rmse(sample_df, "y")
    )
    assert examples_per_fit == [32]


def test_hotspot_job_fits_on_aggregates_and_scores_every_report(
    spark, examples_per_fit, tmp_path
):
    location_exprs = [
        "'North' AS state",
        "string(id % 3) AS county",
        "id % 3 / 2 AS lat",
        "0D AS lon",
    ]
    count_exprs = ["id % 8 AS deaths", "id % 8 * 30 + id % 3 AS confirmed"]
    source = str(tmp_path / "reports.parquet")
    spark.range(1_300_000).selectExpr(
        "id AS report_id", *location_exprs, *count_exprs
    ).write.parquet(source)
    scored = hotspot_model.run(spark, source, HotspotSettings(trees=1)).predictions()
    split_metrics = (
        scored.groupBy("side").agg(F.count("prediction"), r2("actual")).collect()
    )
    assert sum(n_rows for _, n_rows, _ in split_metrics) == 1_300_000
    assert [score for _, _, score in split_metrics] == pytest.approx([1, 1])
    assert examples_per_fit == [24]


def make_skewed_reports(spark, n_rows):
    categorical_exprs = [
        "nullif(string(id % 3), '2') AS state",
        "string(int(sqrt(id % 2500))) AS county",
    ]
    numeric_exprs = [
        "int(sqrt(id % 2500)) / 7 AS lat",
        "3D AS lon",
        "int(log2(id % 97 + 1)) AS deaths",
    ]
    reports = spark.range(n_rows).selectExpr(
        "id AS report_id", *categorical_exprs, *numeric_exprs
    )
    return reports.withColumn("confirmed", F.expr("deaths * lat * 9 + report_id % 11"))


@pytest.mark.usefixtures("always_summed")
def test_raw_rows_of_large_input_are_not_cached(spark):
    reports = make_skewed_reports(spark, 50_000)
    row_counts = []
    original_persist = type(reports).persist

    def counting_persist(df):
        row_counts.append(df.count())
        return original_persist(df)

    with mock.patch.object(type(reports), "persist", counting_persist):
        fit_hotspot_model(reports, HotspotSettings(trees=1))
    assert max(row_counts) <= 3 * 50 * 7


@pytest.mark.usefixtures("always_summed")
def test_hotspot_fit_on_aggregates_matches_fit_on_encoded_rows(spark):
    reports = make_skewed_reports(spark, 6000)
    settings = HotspotSettings(trees=2)
    model = fit_hotspot_model(reports, settings)
    encoder = fit_encoder(reports, settings)
    encoded = encoder.transform(reports)
    features = list(map(scaled, settings.features))
    reference_model = fit_boosted(encoded, features, "confirmed", trees=2)
    scaler = model.stages[1]
    expected = encoder.stages[1]
    assert scaler.means == pytest.approx(expected.means, rel=1e-12)
    for name, stddev in expected.deviations.items():
        assert scaler.deviations[name] == (stddev and pytest.approx(stddev, rel=1e-12))
    for feature in features:
        assert model.regressor.edges[feature] == pytest.approx(
            reference_model.edges[feature]
        )
    assert_rows_equal(model.transform(reports), reference_model.transform(encoded))


@pytest.mark.usefixtures("always_summed")
def test_large_aggregate_is_partitioned_to_use_all_cores(spark, monkeypatch):
    monkeypatch.setattr(trees, "cores", lambda _: 4)
    monkeypatch.setattr(trees, "_MAX_ROWS_PER_TASK", 8)
    with mock.patch.object(GBTRegressor, "fit") as mock_fit:
        fit_boosted(spark.range(32).selectExpr("id AS x", "id AS y"), ["x"], "y")
    assert mock_fit.call_args.args[0].rdd.getNumPartitions() == 8
