"""Queries that run a streaming job over all available data in a table, and return its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import create_small_dataframe
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir
from epitally.streaming import counties, monitors
from epitally.streaming.runtime import RunningJob, stream_table


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: Callable[[DataFrame, str], RunningJob],
) -> DataFrame:
    stream = stream_table(spark, table_path(data_dir, table), table)
    return job(stream, scratch_dir(spark, f"{table}_stream")).result()


def stream_county_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the valid reports from every county CSV file, appending each exactly once."""
    return _run_stream_to_completion(
        spark, data_dir, "county_files", counties.ingest_files
    )


def stream_state_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state features over a deduplicated stream of reports."""
    features = _run_stream_to_completion(
        spark, data_dir, "county_daily", counties.track_state_features
    )
    return features.withColumnRenamed("n_rows", "n_reports")


def stream_county_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each county's latest totals and fatality rate, handling out-of-order reports."""
    latest_totals = _run_stream_to_completion(
        spark, data_dir, "county_daily", counties.track_newest_totals
    )
    report_columns = [
        "report_id",
        "report_date",
        "state",
        "county",
        "confirmed",
        "deaths",
    ]
    return latest_totals.select("county_uid", *report_columns, "fatality_rate")


def stream_state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each state's totals per report date, updating them as revisions arrive."""
    return _run_stream_to_completion(
        spark, data_dir, "county_daily", counties.track_daily_totals
    )


def stream_ridge_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of the last two weeks' reports with a model trained on earlier reports."""
    static_reports = read_table(spark, data_dir, "county_daily")

    def start_scoring_job(reports: DataFrame, output_dir: str) -> RunningJob:
        return counties.score_reports(reports, static_reports, output_dir)

    try:
        return _run_stream_to_completion(
            spark, data_dir, "county_daily", start_scoring_job
        )
    except counties.InsufficientHistoryError:
        schema = "report_id bigint, actual double, prediction double, residual double"
        return create_small_dataframe(spark, [], schema)


def stream_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track regional totals, weekly change and mean fatality rate over streamed snapshot rows."""
    return _run_stream_to_completion(
        spark, data_dir, "country_totals", monitors.track_regions
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each model's RMSE, R2 and bias per report week over a stream of predictions."""
    metrics = _run_stream_to_completion(
        spark, data_dir, "model_predictions", monitors.track_model_metrics
    )
    return metrics.drop("mean_abs_error")


def stream_predicted_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top county by mean prediction per model and state over a stream of predictions."""
    return _run_stream_to_completion(
        spark, data_dir, "model_predictions", monitors.track_hotspots
    )
