"""Queries on the country snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.jobs import snapshot_report as report_job
from epitally.operators import snapshot
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir


def _read_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_totals")


def snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the situation report from the snapshot CSV files and return its key facts."""
    source_path = table_path(data_dir, "snapshot_files")
    facts = report_job.run(
        spark, source_path, scratch_dir(spark, "snapshot_report")
    ).facts
    return facts.where(~F.col("fact").isin("mean_fatality_rate", "mean_recovery_rate"))


def snapshot_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the situation report for the typed snapshot to a text file and return its lines."""
    source_path = table_path(data_dir, "country_totals")
    lines = report_job.run(
        spark, source_path, scratch_dir(spark, "snapshot_report")
    ).lines
    return create_small_dataframe(
        spark, enumerate(lines, 1), "line_no int, line string"
    )


def country_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every snapshot row with its fatality and recovery rates."""
    columns = ["country", "who_region", "confirmed", "deaths", "recovered"]
    return snapshot.with_rates(_read_country_totals(spark, data_dir).select(*columns))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cases, deaths and recoveries and the mean fatality rate per region."""
    return snapshot.region_summary(_read_country_totals(spark, data_dir)).drop(
        "n_rows", "total_week_change"
    )


def country_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top country for each of the six metrics and the number tied for first."""
    return snapshot.find_metric_leaders(
        snapshot.with_rates(_read_country_totals(spark, data_dir))
    )


def region_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three countries per region for each of the six metrics."""
    return snapshot.top_per_region(
        snapshot.with_rates(_read_country_totals(spark, data_dir))
    )


def top_growth_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three regions with the most new cases in the last week."""
    return snapshot.top_regions(_read_country_totals(spark, data_dir))


def region_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by last week's new cases, with mean growth and share of the world total."""
    return snapshot.weekly_trend(_read_country_totals(spark, data_dir))


def region_rate_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean counts in hundreds with mean and pooled rates, per region and worldwide."""
    return snapshot.rate_comparison(_read_country_totals(spark, data_dir))
