"""Jobs that load raw files into typed tables and export cleaned rows to CSV."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import spread
from epitally.operators.cleaning import clean_county_reports
from epitally.sources.counties import parse_county_lines, read_county_reports
from epitally.sources.csv_files import read_lines, read_exported_csv, write_csv
from epitally.sources.predictions import (
    export_by_model,
    read_all_predictions,
    read_export,
)
from epitally.sources.schemas import (
    COUNTY_CSV,
    COUNTY_EXPORT_CSV,
    SNAPSHOT_CSV,
    CsvLayout,
)
from epitally.sources.snapshots import parse_snapshot_lines
from epitally.sources.tables import write_table
from epitally.storage import join_path, is_within_folder

SNAPSHOT_TABLE = "snapshot.parquet"
COUNTY_LINES_TABLE = "county_lines.parquet"
CLEAN_COUNTIES_FOLDER = "counties_cleaned"
PREDICTION_EXPORT_FOLDER = "prediction_export"


class CountyLoadResult(NamedTuple):
    """All loaded lines, plus the well-formed and malformed partitions."""

    lines: DataFrame
    reports: DataFrame
    malformed: DataFrame


def load_snapshot(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load snapshot CSV lines into a typed table, each with its source file and line number."""
    parsed_df = parse_snapshot_lines(read_lines(spark, source, SNAPSHOT_CSV))
    return write_table(parsed_df, join_path(output, SNAPSHOT_TABLE))


def load_counties(spark: SparkSession, source: str, output: str) -> CountyLoadResult:
    """Load county CSV lines into a typed table partitioned by ``well_formed``.

    Writing reports and malformed lines as partitions of one table avoids parsing the text twice.
    """
    df = parse_county_lines(read_lines(spark, source, COUNTY_CSV))
    lines = write_table(
        df, join_path(output, COUNTY_LINES_TABLE), partition_by="well_formed"
    )
    malformed_cols = ["malformed_file", "malformed_text"]
    return CountyLoadResult(
        lines.select(*df.drop(*malformed_cols).columns),
        lines.where("well_formed").drop("well_formed", *malformed_cols),
        lines.where(~F.col("well_formed")).select(
            "file_id", "line_no", *malformed_cols
        ),
    )


def write_clean_counties(
    spark: SparkSession,
    source: str,
    output: str,
    clean: Callable[[DataFrame], DataFrame],
    layout: CsvLayout,
) -> str:
    """Overwrite the cleaned county CSV with the output of ``clean`` and return its directory."""
    path = join_path(output, CLEAN_COUNTIES_FOLDER)
    if is_within_folder(spark, source, path):
        raise ValueError(
            f"Writing {path} would destroy the input; choose another output folder"
        )
    write_csv(spread(clean(read_county_reports(spark, source))), path, layout)
    return path


def export_clean_counties(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the cleaned county CSV that the model jobs take as input, and read it back."""
    path = write_clean_counties(
        spark, source, output, clean_county_reports, COUNTY_EXPORT_CSV
    )
    return read_exported_csv(spark, path, COUNTY_EXPORT_CSV)


def export_predictions(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Export a predictions table as one CSV directory per model, and read it back."""
    path = join_path(output, PREDICTION_EXPORT_FOLDER)
    export_by_model(read_all_predictions(spark, source), path)
    return read_export(spark, path)
