"""Queries that load source CSV files or export to CSV."""

from pyspark.sql import DataFrame, SparkSession

from epitally.jobs import loading
from epitally.operators.predictions import with_errors
from epitally.operators.profiling import infer_field_types
from epitally.sources.counties import find_malformed_county_lines
from epitally.sources.predictions import read_all_predictions
from epitally.sources.schemas import SNAPSHOT_CSV
from epitally.sources.snapshots import get_well_formed_snapshot_lines
from epitally.sources.tables import read_table, table_path
from epitally.storage import scratch_dir


def snapshot_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot CSV files into a typed table with normalised column names."""
    input_path = table_path(data_dir, "snapshot_files")
    return loading.load_snapshot(spark, input_path, scratch_dir(spark, "snapshot_load"))


def county_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county CSV files into a typed table, quarantining malformed lines."""
    input_path = table_path(data_dir, "county_files")
    return loading.load_counties(
        spark, input_path, scratch_dir(spark, "county_load")
    ).lines


def county_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county CSV lines that a load would quarantine, to report to the publisher."""
    return find_malformed_county_lines(read_table(spark, data_dir, "county_files"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each snapshot field's data type, and count its values by type."""
    lines = get_well_formed_snapshot_lines(
        read_table(spark, data_dir, "snapshot_files")
    )
    return infer_field_types(lines, len(SNAPSHOT_CSV))


def prediction_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three models' prediction folders, and add residuals and absolute errors."""
    return with_errors(
        read_all_predictions(spark, table_path(data_dir, "prediction_files"))
    )


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the predictions as one CSV folder per model, and read the folders back."""
    input_path = table_path(data_dir, "model_predictions")
    return loading.export_predictions(
        spark, input_path, scratch_dir(spark, "prediction_export")
    )


def county_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned county reports with the publisher's headers, and read them back."""
    input_path = table_path(data_dir, "county_daily")
    return loading.export_clean_counties(
        spark, input_path, scratch_dir(spark, "county_export")
    )
