"""Readers for the country snapshot, which has one row of cumulative totals per country."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from epitally.sources.csv_files import (
    explode_file_lines,
    has_expected_field_count,
    is_file_table,
    read_csv,
    with_typed_columns,
)
from epitally.sources.schemas import SNAPSHOT_CSV
from epitally.sources.tables import cast_to_layout, is_parquet


def get_well_formed_snapshot_lines(files: DataFrame) -> DataFrame:
    """Return the lines of a file table whose field count matches the snapshot layout."""
    return explode_file_lines(files, ["file_id"]).where(
        has_expected_field_count(SNAPSHOT_CSV)
    )


def parse_snapshot_files(
    files: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse a file table into typed snapshot rows with their source file ID and line number."""
    return parse_snapshot_lines(explode_file_lines(files, ["file_id"]), columns)


def parse_snapshot_lines(
    lines: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Parse lines into typed snapshot rows, skipping those with the wrong field count."""
    valid_lines = lines.where(has_expected_field_count(SNAPSHOT_CSV)).select(
        "file_id", "line_no", "fields"
    )
    return with_typed_columns(valid_lines, SNAPSHOT_CSV, columns)


def read_snapshot(
    spark: SparkSession, location: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read typed snapshot rows from CSV files, a Parquet file table or a typed Parquet table.

    Pass ``columns`` to avoid parsing columns that are not needed.
    """
    if not is_parquet(spark, location):
        return read_csv(spark, location, SNAPSHOT_CSV, columns)
    df = spark.read.parquet(location)
    if is_file_table(df):
        return parse_snapshot_files(df, columns)
    return cast_to_layout(df, SNAPSHOT_CSV)
