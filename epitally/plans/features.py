"""Queries that prepare model input."""

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import materialize
from epitally.functions.columns import alias_columns
from epitally.models import comparison
from epitally.models.features import rank_names, scaled, standardize, with_label
from epitally.models.hotspot import fit_encoder
from epitally.operators import places
from epitally.operators.cleaning import HOTSPOT_RULE
from epitally.operators.sampling import is_history, last_history_day
from epitally.sources.tables import read_table


def _read_county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_daily")


def state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six per-state aggregate features used to train the state model."""
    return places.state_features(_read_county_daily(spark, data_dir))


def state_features_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the state features across all states, leaving the label unscaled."""
    states = materialize(state_features(spark, data_dir))
    scaler = standardize(states, places.STATE_FEATURES)
    scaled_df = scaler.transform(with_label(states, "total_confirmed"))
    return scaled_df.select("state", "label", *map(scaled, places.STATE_FEATURES))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the cleaned reports 80/20 for model comparison, reproducibly on any cluster."""
    split_df = comparison.split_reports(
        _read_county_daily(spark, data_dir), comparison.WITH_LEAKED_LABEL
    )
    return split_df.select("report_id", "state", "confirmed", "side")


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index state and county names by frequency, matching the hotspot model's encoding."""
    return rank_names(
        HOTSPOT_RULE.apply(_read_county_daily(spark, data_dir)), places.AREA
    )


def county_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode hotspot features for all valid reports, excluding the last two weeks from the fit."""
    valid_reports = HOTSPOT_RULE.requiring("report_date").apply(
        _read_county_daily(spark, data_dir)
    )
    split_df = valid_reports.withColumn(
        "is_train", is_history(last_history_day(valid_reports))
    )
    encoded_df = fit_encoder(split_df.where("is_train")).transform(split_df)
    return encoded_df.select(
        *["report_id", "is_train", "state_index", "county_index", "z_lat", "z_lon"],
        *alias_columns(z_state="z_state_index", z_county="z_county_index"),
        "z_deaths",
    )
