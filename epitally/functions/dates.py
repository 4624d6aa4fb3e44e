"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName

SECONDS_PER_DAY = 86_400


def week_start(day: ColumnOrName = "report_date") -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
