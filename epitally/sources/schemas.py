"""Explicit schemas for the CSV files and Parquet tables, so reads need no schema inference."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column

from epitally.functions import parsing


class FieldKind(NamedTuple):
    """A column's SQL type and the expression that parses it from CSV text."""

    sql_type: str
    from_text: Callable[[Column], Column]


NAME = FieldKind("string", parsing.to_name)
INTEGER = FieldKind("bigint", parsing.to_bigint)
NUMBER = FieldKind("double", parsing.to_double)
RATIO = FieldKind("double", parsing.to_ratio)
DATE = FieldKind("date", parsing.to_date)


@dataclass(frozen=True)
class CsvField:
    """A CSV column definition: source header, internal column name and field kind."""

    header: str
    name: str
    kind: FieldKind
    optional: bool = False


CsvLayout = tuple[CsvField, ...]


def layout_to_ddl(layout: CsvLayout) -> str:
    return ", ".join(f"{field.name} {field.kind.sql_type}" for field in layout)


# Country snapshot columns with their source headers, in file order.
SNAPSHOT_CSV = (
    CsvField("Country/Region", "country", NAME),
    CsvField("Confirmed", "confirmed", INTEGER),
    CsvField("Deaths", "deaths", INTEGER),
    CsvField("Recovered", "recovered", INTEGER),
    CsvField("Active", "active", INTEGER),
    CsvField("New cases", "new_cases", INTEGER),
    CsvField("New deaths", "new_deaths", INTEGER),
    CsvField("New recovered", "new_recovered", INTEGER),
    CsvField("Deaths / 100 Cases", "deaths_per_100_cases", RATIO),
    CsvField("Recovered / 100 Cases", "recovered_per_100_cases", RATIO),
    CsvField("Deaths / 100 Recovered", "deaths_per_100_recovered", RATIO),
    CsvField("Confirmed last week", "confirmed_last_week", INTEGER),
    CsvField("1 week change", "week_change", INTEGER),
    CsvField("1 week % increase", "week_pct_increase", RATIO),
    CsvField("WHO Region", "who_region", NAME),
)

# County file columns with their source headers, in file order.
COUNTY_CSV = (
    CsvField("UID", "county_uid", INTEGER, optional=True),
    CsvField("Admin2", "county", NAME),
    CsvField("Province_State", "state", NAME),
    CsvField("Country_Region", "country", NAME),
    CsvField("Lat", "lat", NUMBER),
    CsvField("Long_", "lon", NUMBER),
    CsvField("Date", "report_date", DATE, optional=True),
    CsvField("Confirmed", "confirmed", INTEGER),
    CsvField("Deaths", "deaths", INTEGER),
)

# County exports prepend the report ID to the source columns.
COUNTY_EXPORT_CSV = (
    CsvField("Report_ID", "report_id", INTEGER, optional=True),
    *COUNTY_CSV,
)

# Prediction file columns.
PREDICTION_CSV = (
    CsvField("Confirmed", "actual", NUMBER),
    CsvField("prediction", "prediction", NUMBER),
)

_FILE_TABLE_SCHEMA = (
    "file_id bigint, file_name string, landed_at timestamp, content string"
)

TABLE_SCHEMAS = {
    "county_daily": f"{layout_to_ddl(COUNTY_EXPORT_CSV)}, received_at timestamp",
    "country_totals": layout_to_ddl(SNAPSHOT_CSV),
    "model_predictions": (
        "row_id bigint, model string, state string, county string, report_date date, "
        "actual double, prediction double"
    ),
    "snapshot_files": _FILE_TABLE_SCHEMA,
    "county_files": _FILE_TABLE_SCHEMA,
    "prediction_files": "file_id bigint, folder string, file_name string, content string",
}
