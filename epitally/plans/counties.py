"""Queries on county reports: current totals, changes over time and rankings."""

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs import county_updates
from epitally.operators import places, timeline
from epitally.operators.cleaning import keep_non_negative
from epitally.operators.quantiles import approx_quantiles
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir


def _read_county_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "county_daily")


def county_snapshot_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a snapshot of each county's latest totals, weekly change and fatality rate."""
    return timeline.county_snapshot(_read_county_daily(spark, data_dir))


def state_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each state using the latest report per county."""
    return timeline.state_summary(_read_county_daily(spark, data_dir))


def county_new_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive new cases, new deaths and weekly change per county and day from cumulative totals."""
    return timeline.daily_changes(_read_county_daily(spark, data_dir))


def weekly_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three states with the most new cases in each week."""
    return timeline.fastest_rising_states(_read_county_daily(spark, data_dir))


def state_top_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten counties in each state by average reported cases."""
    return places.top_counties_by_state(_read_county_daily(spark, data_dir))


def state_case_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of reported cases per state, to show skew that a mean hides."""
    reports = keep_non_negative(_read_county_daily(spark, data_dir))
    return approx_quantiles(reports, ["state"], "confirmed", (50, 90, 99))


def category_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of states, county names and areas, per country and overall."""
    return places.approx_count_locations(_read_county_daily(spark, data_dir))


def county_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports in batches into a stored table with one row per county and day."""
    source_path = table_path(data_dir, "county_daily")
    merged = county_updates.upsert_county_days(
        spark, source_path, scratch_dir(spark, "county_days")
    )
    report_cols = ["report_id", "county", "state", "confirmed", "deaths"]
    return merged.select(*timeline.COUNTY_DAY, *report_cols)


def state_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored state features in batches, with revisions replacing earlier reports."""
    source_path = table_path(data_dir, "county_daily")
    output_dir = scratch_dir(spark, "state_features")
    return county_updates.refresh_state_features(spark, source_path, output_dir)
