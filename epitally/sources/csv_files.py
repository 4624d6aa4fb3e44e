"""Read and write CSV data with headers, stored as files or in a *file table*.

A file table has one row per delivered file, with its full text in a ``content`` column. Both sources
are read as numbered lines with a ``fields`` array. The same expressions split and convert the
fields, so parsing is consistent across sources.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epitally.execution import (
    rebalance_by_keys,
    compute_once,
    materialize,
    pin_partitioning,
)
from epitally.functions.columns import alias_columns
from epitally.functions.parsing import INFINITY_TEXT, csv_fields
from epitally.operators.lookup import Lookup
from epitally.sources.schemas import CsvField, CsvLayout
from epitally.sources.tables import is_parquet
from epitally.storage import is_folder

DATA_FILE_SUFFIX = ".csv"
SUCCESS_MARKER = "_SUCCESS"
FILE_COLUMNS = ("file_id", "file_name")

_FILE_SPLIT_KEYS = ["file_name", "first_byte"]
_MAX_FILES_IN_WARNING = 10
# About 11 MB of county reports, or 200 MB if every row has a 2,000-character name.
_ROWS_PER_UNSPLITTABLE_FILE = 100_000

_log = logging.getLogger(__name__)

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnsError(ValueError):
    """Raised when a CSV input is missing required columns."""


def is_file_table(df: DataFrame) -> bool:
    return "content" in df.columns


def data_file_pattern(spark: SparkSession, location: str) -> str:
    """Return the glob for data files: ``*.csv`` for a folder, or ``*`` for an explicit file path."""
    return f"*{DATA_FILE_SUFFIX}" if is_folder(spark, location) else "*"


def explode_file_lines(
    files: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty line after the header, with ``line_no``, ``line`` and ``fields``."""
    text = F.replace("content", F.lit("\r\n"), F.lit("\n"))
    lines = files.select("*", F.posexplode(F.split(text, "\n")).alias("offset", "line"))
    data_lines = lines.drop("content").where(
        (F.col("offset") > 0) & (F.col("line") != "")
    )
    return rebalance_by_keys(data_lines, "file_id", "offset").select(
        *passthrough_columns,
        (F.col("offset") + 1).alias("line_no"),
        "line",
        compute_once(csv_fields(F.col("line")).alias("fields")),
    )


def has_expected_field_count(layout: CsvLayout) -> Column:
    """Return a predicate matching lines with exactly the layout's number of fields."""
    return F.size("fields") == len(layout)


def with_typed_columns(
    lines: DataFrame, layout: CsvLayout, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace ``fields`` with the layout's typed columns, optionally limited to ``columns``."""
    selected_fields = _select_fields(layout, columns)

    def get_raw_value(field: CsvField) -> Column:
        return F.get("fields", layout.index(field))

    # Use one conversion per field kind. One per column would make the generated method too large
    # for the JVM to compile.
    conversions, typed_columns = [], {}
    for kind_index, kind in enumerate(
        dict.fromkeys(field.kind for field in selected_fields)
    ):
        kind_fields, array_name = [
            field for field in selected_fields if field.kind == kind
        ], f"_values_{kind_index}"
        conversions.append(
            F.transform(
                F.array(*map(get_raw_value, kind_fields)), kind.from_text
            ).alias(array_name)
        )
        typed_columns |= {
            field.name: F.col(array_name)[position]
            for position, field in enumerate(kind_fields)
        }

    other_columns = [name for name in lines.columns if name != "fields"]
    converted = lines.select(*other_columns, compute_once(*conversions))
    return converted.select(
        *other_columns,
        *(typed_columns[field.name].alias(field.name) for field in selected_fields),
    )


def _select_fields(layout: CsvLayout, columns: Sequence[str] | None) -> list[CsvField]:
    return [field for field in layout if columns is None or field.name in columns]


class CsvFiles:
    """Reader for CSV files that can be split across any number of tasks.

    A first pass reads each file's header and counts the lines in each split. Columns are resolved by
    header name for each file. A file missing any of the required ``columns`` is rejected with a
    warning, and all its lines are treated as malformed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | list[str],
        layout: CsvLayout,
        columns: Sequence[str] | None = None,
    ):
        pattern = (
            data_file_pattern(spark, location) if isinstance(location, str) else "*"
        )
        text_df = spark.read.text(location, lineSep="\n", pathGlobFilter=pattern)
        raw_line = F.col("value")
        scan_columns = alias_columns(
            file_name="_metadata.file_path",
            first_byte="_metadata.file_block_start",
            row=F.monotonically_increasing_id(),
            line=F.when(
                raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
            ).otherwise(raw_line),
        )
        self._location = location
        self._scan = pin_partitioning(text_df.select(*scan_columns))

        splits = self._scan.groupBy(_FILE_SPLIT_KEYS).agg(
            *alias_columns(
                first_row=F.min("row"),
                n_lines=F.count("*"),
                first_line=F.min_by("line", "row"),
            )
        )
        file_window = Window.partitionBy("file_name").orderBy("first_byte")
        lines_before = F.sum("n_lines").over(file_window) - F.col("n_lines")
        header = F.first("first_line").over(file_window)
        line_offset = lines_before + 1 - F.col("first_row")
        splits = splits.select(
            *_FILE_SPLIT_KEYS, *alias_columns(shift=line_offset, header=header)
        )
        splits = splits.withColumn("header", csv_fields(F.col("header")))
        required_headers = [
            field.header
            for field in _select_fields(layout, columns)
            if not field.optional
        ]
        field_indices = [
            F.array_position("header", field.header).cast("int") - 1 for field in layout
        ]
        header_metadata = alias_columns(
            n_fields=F.size("header"),
            places=F.array(*field_indices),
            missing=F.array_except(
                F.lit(required_headers).cast("array<string>"), "header"
            ),
        )
        self._splits = materialize(
            splits.select(*_FILE_SPLIT_KEYS, "shift", *header_metadata)
        )

    def set_aside(self) -> DataFrame:
        """Return the ``file_name`` and ``missing`` columns of each file with an invalid header."""
        has_invalid_header = (F.col("first_byte") == 0) & (F.size("missing") > 0)
        return self._splits.where(has_invalid_header).select("file_name", "missing")

    def require_columns(self) -> "CsvFiles":
        """Raise if no file has all required columns, which indicates the wrong input, not corruption."""
        best_match = self._splits.orderBy(F.size("missing"), "file_name").first()
        if best_match is None:
            raise MissingColumnsError(f"{self._location} has no CSV file with a header")
        if best_match.missing:
            raise MissingColumnsError(
                f"{self._location} has no column {', '.join(best_match.missing)}"
            )
        return self

    def lines(self) -> DataFrame:
        """Return data lines like :func:`explode_file_lines`, with ``fields`` in layout order.

        Malformed lines have an empty ``fields`` array. ``file_id`` is a hash of the file path.
        """
        for file_name, missing_columns in self.set_aside().take(_MAX_FILES_IN_WARNING):
            _log.warning(
                "Set aside %s, whose header lacks %s",
                file_name,
                ", ".join(missing_columns),
            )
        line_no = (F.col("row") + F.col("shift")).cast("int")
        lines = (
            Lookup(self._splits, _FILE_SPLIT_KEYS)
            .join(self._scan)
            .withColumn("line_no", line_no)
        )
        data_lines = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
        data_lines = data_lines.select(
            "*", compute_once(csv_fields(F.col("line")).alias("found"))
        )
        is_well_formed = (F.size("found") == F.col("n_fields")) & (
            F.size("missing") == 0
        )
        fields = F.transform("places", lambda index: F.get("found", index))
        return data_lines.select(
            F.xxhash64("file_name").alias("file_id"),
            "file_name",
            "line_no",
            "line",
            compute_once(
                F.when(is_well_formed, fields).otherwise(F.array()).alias("fields")
            ),
        )


def read_lines(spark: SparkSession, location: str, layout: CsvLayout) -> DataFrame:
    """Read data lines from a Parquet file table or CSV files, with their source file ID and name."""
    if is_parquet(spark, location):
        return explode_file_lines(spark.read.parquet(location), FILE_COLUMNS)
    return CsvFiles(spark, location, layout).require_columns().lines()


def read_csv(
    spark: SparkSession,
    path: str,
    layout: CsvLayout | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a CSV file with a header, or all ``.csv`` files in a folder.

    With a layout, columns get their internal names and declared types; see :class:`CsvFiles`.
    Unparseable values become null and malformed lines are skipped. Without a layout, Spark infers
    the schema in an extra pass and keeps the headers, which must match across files.
    """
    if layout is None:
        reader = spark.read.options(
            **_CSV_OPTIONS, pathGlobFilter=data_file_pattern(spark, path)
        )
        return reader.csv(path, inferSchema=True, positiveInf=INFINITY_TEXT)
    lines = CsvFiles(spark, path, layout, columns).require_columns().lines()
    return with_typed_columns(
        lines.where(has_expected_field_count(layout)).select("fields"), layout, columns
    )


def _has_string_fields(layout: CsvLayout) -> bool:
    """Check for string fields, which may contain line breaks and so make a file unsplittable."""
    return any(field.kind.sql_type == "string" for field in layout)


def write_csv(
    df: DataFrame,
    path: str,
    layout: CsvLayout | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite a folder with CSV files, using the layout's headers if one is given.

    Layouts with string fields have a row limit per file, since each file is read back by one task.
    """
    if layout is not None:
        output_columns = [F.col(field.name).alias(field.header) for field in layout]
        df = df.select(*output_columns, *partition_by)
    writer = df.write.options(**_CSV_OPTIONS).partitionBy(list(partition_by))
    if layout is not None and _has_string_fields(layout):
        writer = writer.option("maxRecordsPerFile", _ROWS_PER_UNSPLITTABLE_FILE)
    writer.csv(path, mode="overwrite")


def read_exported_csv(
    spark: SparkSession, path: str, layout: CsvLayout, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly, failing on any malformed data."""
    column_defs = [f"`{field.header}` {field.kind.sql_type}" for field in layout]
    schema = ", ".join(column_defs + [f"{name} string" for name in partition_by])
    has_strings = _has_string_fields(layout)
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=has_strings, lineSep="\n", mode="FAILFAST"
    )
    df = reader.csv(path, schema=schema, enforceSchema=False)
    return df.toDF(*(field.name for field in layout), *partition_by)
