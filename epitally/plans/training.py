"""Queries that train tree models. These have no SQL equivalent; tests check held-out accuracy."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import materialize, create_small_dataframe
from epitally.jobs import (
    cleaned_models,
    hotspot_model,
    model_comparison,
    model_study,
    state_model,
)
from epitally.models import comparison, state_forest
from epitally.models.chain import ModelChain
from epitally.models.hotspot import HotspotSettings, fit_hotspot_model
from epitally.operators.cleaning import HOTSPOT_RULE
from epitally.operators.places import AREA, state_features
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir


def _county_daily_path(data_dir: str) -> str:
    return table_path(data_dir, "county_daily")


def _run_model_comparison(
    spark: SparkSession, data_dir: str, settings: comparison.ComparisonSettings
) -> DataFrame:
    output_dir = scratch_dir(spark, "model_comparison")
    result = model_comparison.run(
        spark, _county_daily_path(data_dir), output_dir, settings
    )
    actual = F.col(settings.label).cast("double").alias("actual")
    prediction_columns = map(comparison.prediction_column, result.models)
    return result.scored.select("report_id", actual, "side", *prediction_columns)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three models' test predictions with label leakage, as an upper bound on accuracy."""
    return _run_model_comparison(spark, data_dir, comparison.WITH_LEAKED_LABEL)


def compare_models_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three models' test predictions from deaths and coordinates only (no label leakage)."""
    return _run_model_comparison(spark, data_dir, comparison.ComparisonSettings())


def compare_then_diagnose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three models' predictions, then evaluate each model using only its export."""
    output_dir = scratch_dir(spark, "model_study")
    metrics = model_study.run(
        spark, _county_daily_path(data_dir), output_dir, comparison.WITH_LEAKED_LABEL
    )
    metric_columns = ["rmse", "r2", "mean_residual", "median_residual", "best_rmse"]
    return metrics.select(
        "model", "n_kept", F.col("n_rows").alias("n_test"), *metric_columns
    )


def state_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the state forest on all six features (label included), and rank test states by error."""
    return state_model.run(
        spark, _county_daily_path(data_dir), state_forest.WITH_LEAKED_LABEL
    ).states


def state_forest_no_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the state forest on deaths and coordinates only, and rank test states by error."""
    return state_model.run(spark, _county_daily_path(data_dir)).states


def state_forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold random forest prediction for every state."""
    states = state_features(read_table(spark, data_dir, "county_daily"))
    return state_forest.cross_validate_states(states)


def state_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the state forest's six features by importance, to show the effect of label leakage."""
    states = materialize(state_features(read_table(spark, data_dir, "county_daily")))
    settings = state_forest.WITH_LEAKED_LABEL
    return _rank_feature_importances(
        states, settings.features, state_forest.fit_state_forest(states, settings)
    )


def county_hotspot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot model's mean test prediction per area, with the top ten ranked."""
    return hotspot_model.run(spark, _county_daily_path(data_dir)).areas()


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot model's predictions for all valid reports in the train and test sets."""
    predictions_df = hotspot_model.run(
        spark, _county_daily_path(data_dir)
    ).predictions()
    return predictions_df.select("report_id", *AREA, "actual", "side", "prediction")


def boosting_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hotspot model's train and test error after each tree, to tune the tree count."""
    return hotspot_model.run(spark, _county_daily_path(data_dir)).loss_curve()


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hotspot model on all valid reports, and rank its features by importance."""
    reports = HOTSPOT_RULE.apply(read_table(spark, data_dir, "county_daily"))
    settings = HotspotSettings()
    return _rank_feature_importances(
        reports, settings.features, fit_hotspot_model(reports, settings)
    )


def _rank_feature_importances(
    train: DataFrame, features: Sequence[str], model: ModelChain
) -> DataFrame:
    importances = dict(zip(features, model.regressor.importances(), strict=True))
    ranked_features = sorted(features, key=lambda name: (-importances[name], name))
    n_rows = train.count()
    return create_small_dataframe(
        train.sparkSession,
        [
            (name, n_rows, importances[name], rank)
            for rank, name in enumerate(ranked_features, 1)
        ],
        "feature string, n_rows bigint, importance double, place int",
    )


def clean_then_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the county CSV files into one folder, then train both models on it and score it."""
    input_path = table_path(data_dir, "county_files")
    output_dir = scratch_dir(spark, "cleaned_models")
    return cleaned_models.run(
        spark, input_path, output_dir, state_forest.WITH_LEAKED_LABEL
    ).predictions()


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the hotspot model, then predict cases for reports with a missing count."""
    model_dir = scratch_dir(spark, "hotspot_model")
    hotspot_model.train_and_save(spark, _county_daily_path(data_dir), model_dir)
    estimates = hotspot_model.estimate_missing_counts(
        spark, _county_daily_path(data_dir), model_dir
    )
    return estimates.select("report_id", *AREA, "deaths", "prediction")
