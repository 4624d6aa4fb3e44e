"""Numeric predicates and aggregates that are robust to dirty floating-point data."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from epitally.functions.columns import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return true unless the value is null, NaN or infinite.

    Spark orders NaN above infinity, so two comparisons suffice, and both push down to Parquet.
    """
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def clamp(value: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    return F.least(F.greatest(value, low), high)


def has_multiple_values(value: ColumnOrName) -> Column:
    """Aggregate: true if the group has at least two distinct values.

    Variance is unreliable here: merging partitions can give a constant a tiny positive variance.
    """
    return F.min(value) < F.max(value)


def steady_mean(value: ColumnOrName) -> Column:
    """Aggregate: the mean, clamped to [min, max] so that it is exact for identical values."""
    return clamp(F.avg(value), F.min(value), F.max(value))


def unordered_checksum(value: ColumnOrName) -> Column:
    """Aggregate: an order-independent checksum of the group's values."""
    hashed = F.xxhash64(value)
    # Split the hash into 21-bit chunks so the sums can cover a trillion rows without overflow.
    chunks = [F.shiftright(F.shiftleft(hashed, offset), 43) for offset in (0, 21, 42)]
    return F.array(F.count(value), *map(F.try_sum, chunks))


def round_half_up(mean: Column, decimals: int = 2) -> Column:
    """Round half up, first removing summation error so that ties do not depend on row order."""
    return F.round(F.round(mean, decimals + 8), decimals)


def rounded_mean(value: ColumnOrName, decimals: int = 2) -> Column:
    """Aggregate: the mean, rounded half up."""
    return round_half_up(F.avg(value), decimals)
