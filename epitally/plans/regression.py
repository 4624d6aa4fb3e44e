"""Queries that fit linear regressions of confirmed cases on deaths and coordinates."""

from pyspark.sql import DataFrame, SparkSession

from epitally.models import tuning
from epitally.models.linear import (
    LINEAR_FEATURES,
    ElasticNetPenalty,
    fit_ridge_by_group,
)
from epitally.operators.cleaning import LINEAR_RULE
from epitally.sources.tables import read_table

_LABEL = "confirmed"


def _read_clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return LINEAR_RULE.apply(read_table(spark, data_dir, "county_daily"))


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model on all valid reports, and return its coefficients, RMSE and R2."""
    coefficients = tuning.coefficient_table(
        _read_clean_reports(spark, data_dir),
        LINEAR_FEATURES,
        _LABEL,
        [ElasticNetPenalty()],
    )
    return coefficients.drop("penalty", "l1_share", "objective")


def elastic_net_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elastic-net coefficients and objective for nine hyperparameter combinations."""
    reports = _read_clean_reports(spark, data_dir)
    coefficients = tuning.coefficient_table(
        reports, LINEAR_FEATURES, _LABEL, tuning.PENALTY_GRID
    )
    return coefficients.drop("rmse", "r2")


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of nine elastic-net settings on each of five folds, and flag the best."""
    return tuning.tune_linear(
        _read_clean_reports(spark, data_dir), LINEAR_FEATURES, _LABEL
    ).scores


def ridge_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression of cases on deaths per state, to compare slopes across states."""
    coefficients = fit_ridge_by_group(
        _read_clean_reports(spark, data_dir), ["state"], "deaths", _LABEL
    )
    return coefficients.withColumnRenamed("slope", "coef_deaths")


def ridge_weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the ridge model on each week, training only on the preceding weeks."""
    return tuning.weekly_backtest(
        _read_clean_reports(spark, data_dir), LINEAR_FEATURES, _LABEL
    )
