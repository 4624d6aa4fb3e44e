"""Writer for text reports."""

from pyspark.sql import DataFrame

from epitally.storage import write_lines


def write_report(lines: DataFrame, path: str) -> None:
    """Overwrite a single UTF-8 text file with the ``line`` column, ordered by ``position``."""
    ordered = lines.orderBy("position").select("line")
    write_lines(
        lines.sparkSession, path, (row.line for row in ordered.toLocalIterator())
    )
