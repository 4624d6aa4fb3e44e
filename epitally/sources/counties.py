"""Readers for county reports, each holding a county's cumulative totals as of one day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.sources.csv_files import (
    FILE_COLUMNS,
    SUCCESS_MARKER,
    CsvFiles,
    explode_file_lines,
    has_expected_field_count,
    is_file_table,
    read_exported_csv,
    with_typed_columns,
)
from epitally.sources.schemas import COUNTY_CSV, COUNTY_EXPORT_CSV, CsvLayout
from epitally.sources.tables import cast_to_layout, is_parquet
from epitally.storage import join_path, exists


def parse_county_files(files: DataFrame) -> DataFrame:
    """Parse a file table into one row per data line; see :func:`parse_county_lines`."""
    return parse_county_lines(explode_file_lines(files, FILE_COLUMNS))


def parse_county_lines(lines: DataFrame) -> DataFrame:
    """Parse county CSV lines into typed columns, returning one row per data line.

    The typed columns are populated for ``well_formed`` lines and null otherwise. Malformed lines
    set ``malformed_file`` and ``malformed_text``, so that they can be reported to the publisher.
    """
    lines = lines.withColumn("well_formed", has_expected_field_count(COUNTY_CSV))
    well_formed = F.col("well_formed")
    typed_df = with_typed_columns(
        lines.withColumn("fields", F.when(well_formed, F.col("fields"))), COUNTY_CSV
    )
    return typed_df.select(
        "file_id",
        "line_no",
        "well_formed",
        *(field.name for field in COUNTY_CSV),
        F.when(~well_formed, F.col("file_name")).alias("malformed_file"),
        F.when(~well_formed, F.col("line")).alias("malformed_text"),
    )


def find_malformed_county_lines(files: DataFrame) -> DataFrame:
    """Return the lines of a file table with the wrong field count, without casting any fields."""
    malformed_lines = explode_file_lines(files, FILE_COLUMNS).where(
        ~has_expected_field_count(COUNTY_CSV)
    )
    return malformed_lines.withColumn("n_fields", F.size("fields")).drop("fields")


def read_county_reports(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read typed county reports from CSV files, a Parquet file table or a typed Parquet table.

    CSV input only needs to contain the requested ``columns``. A missing ``report_id`` defaults to
    a hash of the report's content, so that duplicates are assigned to the same train/test split.
    """
    if not is_parquet(spark, path):
        if _is_cleaned_export(spark, path):
            return read_exported_csv(spark, path, COUNTY_EXPORT_CSV)
        files = CsvFiles(spark, path, COUNTY_EXPORT_CSV, columns).require_columns()
        return _reports_from_lines(files.lines(), COUNTY_EXPORT_CSV, columns)

    df = spark.read.parquet(path)
    if is_file_table(df):
        return _reports_from_lines(explode_file_lines(df), COUNTY_CSV, columns)
    if "report_id" not in df.columns:
        hash_columns = [field.name for field in COUNTY_CSV if field.name in df.columns]
        df = df.withColumn("report_id", F.xxhash64(*hash_columns))
    return cast_to_layout(df, COUNTY_CSV)


def _reports_from_lines(
    lines: DataFrame, layout: CsvLayout, columns: Sequence[str] | None
) -> DataFrame:
    hashed_lines = lines.where(has_expected_field_count(layout)).select(
        "fields", F.xxhash64("line").alias("line_hash")
    )
    reports = with_typed_columns(
        hashed_lines, layout, None if columns is None else ["report_id", *columns]
    )
    id_columns = [
        name for name in ("report_id", "line_hash") if name in reports.columns
    ]
    return reports.withColumn("report_id", F.coalesce(*id_columns)).drop("line_hash")


def _is_cleaned_export(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` holds a completed export of cleaned county reports.

    Exports may contain NaN and quoted line breaks, which indicate corrupt data in source files.
    """
    export_header = ",".join(field.header for field in COUNTY_EXPORT_CSV)
    has_success_marker = exists(spark, join_path(path, SUCCESS_MARKER))
    return has_success_marker and spark.read.text(path).first() == (export_header,)
