"""Rate and growth metrics for case counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column
from epitally.functions.numeric import finite_or_null, rounded_mean


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio as a percentage, or null unless ``denominator`` is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator) / denominator * 100)


def fatality_rate(
    deaths: ColumnOrName = "deaths", confirmed: ColumnOrName = "confirmed"
) -> Column:
    """Return deaths as a percentage of cases, or 0 if the case count is null or non-positive."""
    return percent(deaths, confirmed).otherwise(0.0)


def recovery_rate(
    recovered: ColumnOrName = "recovered", confirmed: ColumnOrName = "confirmed"
) -> Column:
    """Return the percentage of cases recovered, or 0 if the case count is null or non-positive."""
    return percent(recovered, confirmed).otherwise(0.0)


def pooled_rate(outcome: ColumnOrName, confirmed: ColumnOrName = "confirmed") -> Column:
    """Aggregate: total outcomes as a percentage of total cases, i.e. the case-weighted rate."""
    outcome = as_column(outcome).cast("double")
    confirmed = as_column(confirmed).cast("double")
    is_valid = (confirmed > 0) & outcome.isNotNull()
    return percent(F.sum(F.when(is_valid, outcome)), F.sum(F.when(is_valid, confirmed)))


def total_change(change: ColumnOrName = "week_change") -> Column:
    """Aggregate: the net change, including corrections, summed as a decimal to avoid overflow."""
    return F.sum(as_column(change).cast("decimal(20,0)"))


def mean_growth(percent_increase: ColumnOrName = "week_pct_increase") -> Column:
    """Aggregate: the unweighted mean of the finite growth percentages, to two decimals."""
    return rounded_mean(finite_or_null(percent_increase))


def in_hundreds(count: Column) -> Column:
    """Convert a count to units of one hundred, rounded to two decimals."""
    return F.round(count) / 100


def mean_in_hundreds(count: ColumnOrName) -> Column:
    """Aggregate: the mean count in units of one hundred, to two decimals. It is not a rate."""
    return in_hundreds(F.avg(count))
