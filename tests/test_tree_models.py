"""Tests for model jobs: outputs against brute-force calculations, and accuracy on held-out rows."""

import json
import re
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions.errors import r2
from epitally.jobs import cleaned_models, hotspot_model, model_comparison
from epitally.models import comparison, state_forest
from epitally.models.chain import ModelChain
from epitally.models.features import LabelLeakError, assemble_features
from epitally.models.hotspot import HotspotSettings, fit_hotspot_model
from epitally.models.trees import TreeModel, fit_boosted, fit_forest
from epitally.operators.cleaning import LINEAR_RULE
from epitally.operators.places import state_features
from epitally.operators.predictions import MODEL_CODES
from epitally.operators.sampling import split
from epitally.plans import training
from epitally.plans.features_sql import STATE_FEATURES
from epitally.plans.files_sql import COUNTY_CSV_LOAD
from epitally.plans.shared_sql import COMPARISON_ROWS, HOTSPOT_ROWS
from epitally.sources.tables import read_table, table_path
from tests import made_up
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    query_to_pandas,
    make_table_df,
    r_squared,
    root_mean_square,
)

SMALL_FOREST_SETTINGS = HotspotSettings(trees=2, depth=3)


def fetch_rows(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


@pytest.fixture(scope="module")
def hotspot(spark, awkward_dir):
    return hotspot_model.run(spark, table_path(awkward_dir, "county_daily"))


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "condition", "least_linear_r2"),
    [
        (training.compare_models, "true", 0.99),
        (training.compare_models_no_leak, "isfinite(lat) AND isfinite(lon)", 0.5),
    ],
    ids=["leaked", "honest"],
)
def test_model_comparison_scores_only_test_rows(
    spark, request, tables, query, condition, least_linear_r2
):
    data_dir = request.getfixturevalue(tables)
    result = query(spark, data_dir)
    expected_sql = (
        f"SELECT report_id, confirmed::DOUBLE FROM {COMPARISON_ROWS} WHERE {condition}"
    )
    assert_rows_equal(
        result.select("report_id", "actual"), fetch_rows(data_dir, expected_sql)
    )

    pdf = result.toPandas()
    train = pdf[pdf.side == "train"]
    test = pdf[pdf.side == "test"]
    assert train.filter(like="pred_").isna().all(axis=None)
    assert np.isfinite(test.filter(like="pred_")).all(axis=None)
    assert r_squared(test.actual, test.pred_lr) > least_linear_r2
    assert r_squared(test.actual, test.pred_cv) > least_linear_r2
    assert r_squared(test.actual, test.pred_rf) > 0.3
    assert test.pred_rf.between(train.actual.min(), train.actual.max()).all()


def test_comparison_exports_and_metrics_match_returned_predictions(
    spark, awkward_dir, tmp_path
):
    result = model_comparison.run(
        spark, table_path(awkward_dir, "county_daily"), str(tmp_path)
    )
    test = result.scored.where("side = 'test'").drop("received_at").toPandas()
    assert (
        json.loads((tmp_path / model_comparison.METRICS_FILE).read_text())
        == result.metrics
    )
    for model, code in MODEL_CODES.items():
        predicted = test[f"pred_{code}"]
        exported = pd.concat(
            map(pd.read_csv, (tmp_path / f"predictions_{code}").glob("*.csv"))
        )
        assert list(exported.columns) == ["Confirmed", "prediction"]
        assert_rows_equal(
            exported.itertuples(index=False), zip(test.confirmed * 1.0, predicted)
        )
        assert result.metrics[model] == pytest.approx(
            {
                "n_rows": len(test),
                "r2": r_squared(test.confirmed, predicted),
                "rmse": root_mean_square(predicted - test.confirmed),
            }
        )


def test_held_out_labels_do_not_leak_into_compared_models(spark, tmp_path):
    def get_test_predictions(name, reports):
        source = made_up.write_part_file(tmp_path / name, "county_daily", reports, 0)
        scored = model_comparison.run(spark, source, str(tmp_path / name)).scored
        return scored.where("side = 'test'").select(
            "report_id", "pred_lr", "pred_rf", "pred_cv"
        )

    reports = made_up.make_edge_case_tables()["county_daily"]
    before = get_test_predictions("before", reports).collect()
    test_ids = {row.report_id for row in before}
    relabeled_reports = [
        r | {"confirmed": 10**6} if r["report_id"] in test_ids else r for r in reports
    ]
    assert_rows_equal(get_test_predictions("after", relabeled_reports), before)


@pytest.mark.parametrize(
    "query", [training.state_forest_model, training.state_forest_no_leak]
)
def test_state_forest_computes_metrics_and_error_ranks_on_test_split(
    spark, sample_dir, query
):
    result = query(spark, sample_dir)
    labels_sql = f"SELECT state, total_confirmed FROM ({STATE_FEATURES})"
    assert_rows_equal(
        result.select("state", "label"), fetch_rows(sample_dir, labels_sql)
    )

    states = result.toPandas()
    train = states[states.side == "train"]
    test = states[states.side == "test"]
    assert 0.1 < len(test) / len(states) < 0.3
    assert states.prediction.between(train.label.min(), train.label.max()).all()
    assert r_squared(train.label, train.prediction) > 0.5
    assert np.allclose(states.abs_error, (states.label - states.prediction).abs())
    assert np.allclose(states.rmse, root_mean_square(test.abs_error))
    assert np.allclose(states.r2, r_squared(test.label, test.prediction))
    assert states.error_place.count() == 10
    assert list(test.nlargest(10, "abs_error").error_place) == list(range(1, 11))


def test_out_of_fold_predictions_are_rank_correlated_with_labels(spark, sample_dir):
    states = training.state_forest_cross_validation(spark, sample_dir).toPandas()
    assert (
        len(states) == len(query_to_pandas(sample_dir, STATE_FEATURES))
        and states.state.is_unique
    )
    assert set(states.fold) == set(range(5))
    assert states.prediction.rank().corr(states.label.rank()) > 0.7
    for fold, held_out in states.groupby("fold"):
        train = states[states.fold != fold]
        assert held_out.prediction.between(train.label.min(), train.label.max()).all()


def test_out_of_fold_prediction_is_independent_of_own_label_and_partitioning(
    spark, tiny_dir
):
    def score_null_state(states):
        settings = state_forest.StateForestSettings(trees=5, depth=3)
        return (
            state_forest.cross_validate_states(states, settings)
            .where("state IS NULL")
            .first()
        )

    states = state_features(read_table(spark, tiny_dir, "county_daily"))
    label = F.when(F.col("state").isNull(), 1e9).otherwise(F.col("total_confirmed"))
    relabeled_row = score_null_state(
        states.withColumn("total_confirmed", label).repartition(3)
    )
    assert (
        relabeled_row.label == 1e9
        and relabeled_row.prediction == score_null_state(states).prediction
    )


def test_single_state_keeps_its_split_assignment(spark):
    names = spark.range(30).select(F.col("id").cast("string").alias("state"))
    held_out_state = split(names, key="state")[1].first().state
    states = state_features(
        make_table_df(spark, "county_daily", [made_up.report(1, state=held_out_state)])
    )
    expected = (held_out_state, 100.0, "test", None, None, None, None, None)
    assert_rows_equal(state_forest.hold_out_states(states), [expected])


def test_state_forest_ranks_leaked_label_above_coordinates(spark, sample_dir):
    importances = (
        training.state_forest_importance(spark, sample_dir)
        .toPandas()
        .set_index("feature")
    )
    assert importances.importance.sum() == pytest.approx(1) and list(
        importances.place
    ) == [1, 2, 3, 4, 5, 6]
    assert (
        importances.importance["total_confirmed"]
        > importances.importance[["avg_lat", "avg_lon"]].sum()
    )


def test_single_state_has_null_out_of_fold_prediction(spark):
    states = state_features(make_table_df(spark, "county_daily", [made_up.report(1)]))
    result = state_forest.cross_validate_states(states).drop("fold")
    assert_rows_equal(result, [("North", 100.0, None, None)])


def test_boosted_model_matches_mllib(spark):
    rng = np.random.default_rng(4)
    feature_rows = enumerate(rng.integers(0, 9, (2000, 2)).tolist())
    values = [
        (n, a, b, (a - 3.5) ** 2 - b + rng.normal()) for n, (a, b) in feature_rows
    ]
    df = create_small_dataframe(
        spark, values, "report_id int, a int, b int, y double"
    ).coalesce(1)
    model = fit_boosted(df, ["a", "b"], "y", trees=4, depth=2)
    assembled_df = assemble_features(df, ["a", "b"])
    mllib_model = GBTRegressor(labelCol="y", maxIter=4, maxDepth=2).fit(assembled_df)
    assert_rows_equal(
        model.transform(df), mllib_model.transform(assembled_df).drop("features")
    )
    assert model.importances() == pytest.approx(list(mllib_model.featureImportances))


@pytest.mark.parametrize(
    ("fit", "regressor"),
    [(fit_forest, RandomForestRegressor), (fit_boosted, GBTRegressor)],
)
def test_heavy_duplication_preserves_bins_and_accuracy(spark, fit, regressor):
    rng = np.random.default_rng(1)
    values = [
        (a, b, np.sin(9 * a) + b + rng.normal(0, 0.1))
        for a, b in rng.random((400, 2)).tolist()
    ]
    reports = assemble_features(
        create_small_dataframe(spark, values, "a double, b double, y double").coalesce(
            2
        ),
        ["a", "b"],
    )
    duplicated_df = reports.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(150)))
    )
    size_params = {"numTrees" if regressor is RandomForestRegressor else "maxIter": 4}

    def mean_r2(models):
        return np.mean(
            [model.transform(reports).agg(r2("y")).first()[0] for model in models]
        )

    tree_models = [
        fit(duplicated_df, ["a", "b"], "y", trees=4, seed=seed) for seed in range(3)
    ]
    mllib_models = [
        regressor(labelCol="y", seed=seed, **size_params).fit(duplicated_df)
        for seed in range(3)
    ]
    assert mean_r2(tree_models) == pytest.approx(mean_r2(mllib_models), abs=0.05)
    for model in tree_models:
        assert (
            len(set(re.findall(r"feature 0 <= (\S+)", model.ensemble.toDebugString)))
            > 16
        )


def test_boosting_weights_reports_by_duplicate_count(spark):
    values = [(1.0, 10.0, 2_500), (1.0, 20.0, 1_000), (1.0, 70.0, 1)]
    reports = create_small_dataframe(spark, values, "x double, y double, n int")
    duplicated_df = reports.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))
    predicted = (
        fit_boosted(duplicated_df, ["x"], "y", trees=1)
        .transform(reports)
        .first()
        .prediction
    )
    assert predicted == pytest.approx(45_070 / 3_501, rel=1e-12)


def test_forest_fit_is_independent_of_partitioning(spark, sample_dir):
    reports = LINEAR_RULE.apply(read_table(spark, sample_dir, "county_daily"))
    first, second = (
        fit_forest(train_df, ["deaths", "lat"], "confirmed", trees=3).transform(
            reports.limit(500)
        )
        for train_df in (reports, reports.repartition(5))
    )
    assert_rows_equal(first, second)


@pytest.mark.parametrize("labels", [[1000], [1000, 1010, 1020]])
def test_forest_predictions_stay_within_label_range_on_tiny_input(spark, labels):
    reports = [
        made_up.report(n, deaths=n, confirmed=label) for n, label in enumerate(labels)
    ]
    df = make_table_df(spark, "county_daily", reports)
    scored = fit_forest(df, ["deaths"], "confirmed", trees=50).transform(df).collect()
    assert all(min(labels) <= row.prediction <= max(labels) for row in scored)


def test_area_metrics_match_aggregated_row_predictions(hotspot):
    pdf = hotspot.model.transform(hotspot.rows).drop("received_at").toPandas()
    train = pdf[pdf.side == "train"]
    test = pdf[pdf.side == "test"]
    rmse = root_mean_square(test.prediction - test.confirmed)
    baseline_rmse = root_mean_square(train.confirmed.mean() - test.confirmed)
    assert rmse < baseline_rmse / 2

    means = test.groupby(["state", "county"]).prediction.mean()
    top_areas = sorted(means.index, key=lambda area: (-means[area], area))[:10]
    expected = []
    for area, group in pdf.groupby(["state", "county"]):
        test_rows = group[group.side == "test"]
        metrics = (
            (test_rows.confirmed.mean(), means[area])
            if len(test_rows)
            else (None, None)
        )
        rank = top_areas.index(area) + 1 if area in top_areas else None
        expected.append(
            (*area, len(group), len(test_rows), *metrics, rank, rmse, baseline_rmse)
        )
    assert_rows_equal(hotspot.areas(), expected)


def test_loss_curve_decreases_and_ends_at_full_model_rmse(hotspot):
    curve = hotspot.loss_curve().toPandas().sort_values("n_trees")
    pdf = hotspot.model.transform(hotspot.rows).drop("received_at").toPandas()
    assert (
        list(curve.n_trees) == list(range(1, 21)) and (curve.n_rows == len(pdf)).all()
    )
    assert (curve.train_rmse.diff().dropna() < 0).all()
    assert list(curve[curve.is_best].index) == [curve.test_rmse.idxmin()]
    for split_name, group in pdf.groupby("side"):
        rmse = root_mean_square(group.prediction - group.confirmed)
        assert curve[f"{split_name}_rmse"].iloc[-1] == pytest.approx(rmse)


def test_loss_curve_suppresses_rounding_noise_but_keeps_real_increases(hotspot):
    with mock.patch.object(
        TreeModel, "staged_rmse", return_value=[3.0, 3.0 + 4e-16, 3.5]
    ):
        curve = hotspot.loss_curve().orderBy("n_trees").take(3)
    assert [row.train_rmse for row in curve] == [3.0, 3.0, 3.5]


def test_hotspot_and_state_models_train_on_cleaned_files(spark, sample_dir, tmp_path):
    source = table_path(sample_dir, "county_files")
    models = cleaned_models.run(
        spark, source, str(tmp_path), state_forest.WITH_LEAKED_LABEL
    )
    result = models.predictions()
    valid_rows_sql = f"""({COUNTY_CSV_LOAD}) WHERE confirmed >= 0 AND isfinite(lat) AND isfinite(lon)
        AND county || state || country || deaths IS NOT NULL"""
    expected_sql = f"""SELECT 'hotspot', state, county, confirmed::DOUBLE FROM {valid_rows_sql} UNION ALL
        SELECT 'state_forest', state, NULL, sum(confirmed)::DOUBLE FROM {valid_rows_sql} GROUP BY state"""
    assert_rows_equal(
        result.select("model", "state", "county", "actual"),
        fetch_rows(sample_dir, expected_sql),
    )
    headers = {
        file.read_text().partition("\n")[0]
        for file in tmp_path.glob("counties_cleaned/*.csv")
    }
    assert headers == {made_up.COUNTY_HEADER}

    for (model, split_name), group in result.toPandas().groupby(["model", "side"]):
        assert group.shown.sum() == (min(10, len(group)) if split_name == "test" else 0)
        assert np.isfinite(group.prediction).all()
        assert r_squared(group.actual, group.prediction) > 0.5 or (
            model,
            split_name,
        ) == ("state_forest", "test")


def test_boosted_predictions_cover_every_row_and_beat_mean_baseline(spark, tiny_dir):
    result = training.boosted_predictions(spark, tiny_dir)
    expected_sql = (
        f"SELECT report_id, state, county, confirmed::DOUBLE FROM {HOTSPOT_ROWS}"
    )
    assert_rows_equal(
        result.drop("side", "prediction"), fetch_rows(tiny_dir, expected_sql)
    )
    for _, group in result.toPandas().groupby("side"):
        assert r_squared(group.actual, group.prediction) > 0.8


def test_only_predictive_feature_has_nonzero_importance(spark, tmp_path):
    reports = [made_up.report(n, deaths=n % 9, confirmed=n % 9 * 30) for n in range(90)]
    made_up.write_part_file(tmp_path, "county_daily", reports, 0)
    ranked_features = ["deaths", "county_index", "lat", "lon", "state_index"]
    expected = [
        (name, 90, float(rank == 1), rank)
        for rank, name in enumerate(ranked_features, 1)
    ]
    assert_rows_equal(
        training.boosted_feature_importance(spark, str(tmp_path)), expected
    )


def test_loaded_model_matches_last_saved_model(spark, hotspot, tmp_path):
    unseen_state_reports = [
        made_up.report(1, state=None),
        made_up.report(2, state="Never seen"),
    ]
    df = hotspot.test.unionByName(
        make_table_df(spark, "county_daily", unseen_state_reports), True
    )
    fit_hotspot_model(hotspot.test, SMALL_FOREST_SETTINGS).save(spark, str(tmp_path))
    hotspot.model.save(spark, str(tmp_path))
    scored = ModelChain.load(spark, str(tmp_path)).transform(df)
    assert_rows_equal(scored, hotspot.model.transform(df))
    first, second = scored.where("side IS NULL").collect()
    assert first.prediction == second.prediction and np.isfinite(first.prediction)


def test_saved_model_scores_reports_with_null_confirmed(spark, awkward_dir):
    result = training.saved_model_scoring(spark, awkward_dir)
    unlabeled_sql = """
        SELECT report_id, state, county, deaths FROM county_daily
        WHERE confirmed IS NULL AND deaths IS NOT NULL AND isfinite(lat) AND isfinite(lon)"""
    assert_rows_equal(result.drop("prediction"), fetch_rows(awkward_dir, unlabeled_sql))
    assert result.corr("prediction", "deaths") > 0.9


@pytest.mark.usefixtures("nothing_is_small")
def test_hotspot_model_fits_and_round_trips_on_large_data_code_path(
    spark, awkward_dir, tmp_path
):
    result = hotspot_model.run(
        spark, table_path(awkward_dir, "county_daily"), SMALL_FOREST_SETTINGS
    )
    area = result.areas().first()
    assert area.rmse < area.baseline_rmse
    result.model.save(spark, str(tmp_path))
    loaded_model = ModelChain.load(spark, str(tmp_path))
    assert_rows_equal(
        loaded_model.transform(result.test), result.model.transform(result.test)
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (training.compare_models, 0),
        (training.state_forest_model, 0),
        (training.state_forest_cross_validation, 0),
        (training.county_hotspot_model, 0),
        (training.saved_model_scoring, 0),
        (training.clean_then_model, 0),
        (training.boosting_loss_curve, 20),
        (training.boosted_feature_importance, 5),
    ],
)
def test_training_queries_handle_empty_input(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


def test_label_as_feature_raises_label_leak_error(spark):
    df = make_table_df(spark, "county_daily", [made_up.report(1)])
    invalid_calls = [
        lambda: fit_forest(df, ["confirmed"], "confirmed"),
        lambda: fit_boosted(df, ["confirmed"], "confirmed"),
        lambda: HotspotSettings(numeric=("confirmed",)),
        lambda: comparison.ComparisonSettings(features=("confirmed", "deaths")),
        lambda: state_forest.StateForestSettings(features=("total_confirmed",)),
        lambda: state_forest.StateForestSettings(features=("label", "avg_lat")),
    ]
    for call in invalid_calls:
        with pytest.raises(LabelLeakError):
            call()
