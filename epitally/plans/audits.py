"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from epitally.models import comparison, state_forest
from epitally.models.hotspot import HotspotSettings
from epitally.operators import profiling, timeline
from epitally.operators.cleaning import (
    COMPARISON_RULE,
    HOTSPOT_RULE,
    STATE_MODEL_RULE,
    CleaningRule,
)
from epitally.operators.places import state_features
from epitally.operators.profiling import TrainingSetup
from epitally.operators.snapshot import find_inconsistent_metrics
from epitally.sources.tables import read_table


def _read_county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_daily")


def county_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each model's cleaning rule keeps per state, and those it drops by reason."""
    rules = {
        "comparison": COMPARISON_RULE,
        "state_model": STATE_MODEL_RULE,
        "hotspot": HOTSPOT_RULE,
    }
    return profiling.cleaning_audit(
        _read_county_daily(spark, data_dir), rules, by="state"
    )


def county_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four numeric model inputs: nulls, anomalous values, range and spread."""
    return profiling.column_profile(
        _read_county_daily(spark, data_dir), STATE_MODEL_RULE.required
    )


def county_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each state's reports for duplicates, revisions, decreasing totals and maximum delay."""
    return timeline.feed_audit(_read_county_daily(spark, data_dir))


def snapshot_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find precomputed snapshot metrics that are inconsistent with the counts in the same row."""
    return find_inconsistent_metrics(read_table(spark, data_dir, "country_totals"))


def country_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each country's published case total with the sum over its counties."""
    snapshot = read_table(spark, data_dir, "country_totals")
    return timeline.reconcile_countries(_read_county_daily(spark, data_dir), snapshot)


def label_leak_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's correlation with its label to detect label leakage."""
    reports = _read_county_daily(spark, data_dir)
    comparison_settings = comparison.WITH_LEAKED_LABEL
    hotspot_settings = HotspotSettings()
    forest_settings = state_forest.WITH_LEAKED_LABEL
    report_setups = [
        TrainingSetup(
            "comparison",
            comparison_settings.rule,
            comparison_settings.features,
            comparison_settings.label,
        ),
        TrainingSetup(
            "hotspot", HOTSPOT_RULE, hotspot_settings.numeric, hotspot_settings.label
        ),
    ]
    state_setups = [
        TrainingSetup(
            "state_model",
            CleaningRule(()),
            forest_settings.features,
            forest_settings.label,
        )
    ]
    return profiling.label_correlations(reports, report_setups).union(
        profiling.label_correlations(state_features(reports), state_setups)
    )
