"""Build a snapshot report covering the most affected locations, case growth and case outcomes."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from epitally.execution import create_small_dataframe
from epitally.operators.snapshot import REPORT_COLUMNS, report_facts
from epitally.sources.snapshots import read_snapshot
from epitally.storage import join_path, write_lines

REPORT_FILE = "snapshot_report.txt"

_SEPARATOR_LINE = "=" * 60
_UNKNOWN = "n/a"


class SnapshotReport(NamedTuple):
    """The report's facts (``fact``, ``place``, ``name``, ``value``) and its formatted lines."""

    facts: DataFrame
    lines: list[str]


def run(spark: SparkSession, source: str, output: str) -> SnapshotReport:
    """Read the snapshot at ``source`` and write its report to the ``output`` folder."""
    facts = report_facts(read_snapshot(spark, source, REPORT_COLUMNS)).collect()
    lines = list(_format_report_lines(facts))
    write_lines(spark, join_path(output, REPORT_FILE), lines)
    rows = [(row.fact, row.place, row.name, row.value) for row in facts]
    schema = "fact string, place int, name string, value double"
    return SnapshotReport(create_small_dataframe(spark, rows, schema), lines)


def _format_report_lines(facts: Sequence[Row]) -> Iterator[str]:
    def format_rows(fact: str, template: str) -> list[str]:
        rows = sorted(
            (row for row in facts if row.fact == fact), key=lambda row: row.place
        )
        names = (_UNKNOWN if row.name is None else row.name for row in rows)
        return [
            template.format(name=name, value=row.printed)
            for name, row in zip(names, rows)
        ]

    def format_line(label: str, fact: str, template: str = "{value}") -> str:
        return f"{label}: {next(iter(format_rows(fact, template)), _UNKNOWN)}"

    fatality_line = format_line(
        "Highest fatality", "highest_fatality_rate", "{name} ({value}%)"
    )
    yield from ("Data Analysis Report", _SEPARATOR_LINE)
    yield format_line("Most confirmed", "most_confirmed", "{name} ({value} cases)")
    yield format_line("Most deaths", "most_deaths", "{name} ({value} deaths)")
    yield from (fatality_line, _SEPARATOR_LINE)
    yield format_line("Weekly change", "total_week_change")
    yield format_line("Largest change", "largest_week_change", "{name} ({value})")
    yield format_line("Mean increase", "mean_week_pct_increase", "{value}%")
    yield from (
        "Top regions:",
        *format_rows("top_region", "{name}: {value}"),
        _SEPARATOR_LINE,
    )
    yield format_line("Mean deaths/100", "mean_deaths_in_hundreds")
    yield format_line("Mean recovered/100", "mean_recovered_in_hundreds")
    yield fatality_line
    yield format_line("Highest recovery", "highest_recovery_rate", "{name} ({value}%)")
    yield _SEPARATOR_LINE
