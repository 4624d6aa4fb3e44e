"""Exact medians and approximate quantiles for groups of any size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from epitally.execution import coalesce_for_sketches, materialize
from epitally.functions.columns import ColumnOrName, as_column, alias_columns
from epitally.functions.numeric import clamp
from epitally.operators.lookup import Lookup

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 4000
# Maximum number of values per group to sort in a single task.
MAX_SORTED_VALUES = 1_000_000

_GRID_STEPS = 1000
# One grid step is four times the sketch error, so bounds with this margin always contain the median.
_MARGIN_STEPS = 1


def approx_quantiles(
    rows: DataFrame, by: Sequence[str], value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return one row per group and ``pct`` with the group's ``n_rows`` and approximate percentile.

    Runs in a single pass, with each task shuffling one bounded-size sketch per group.
    """
    sketch = F.percentile_approx(
        value, [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    group_stats = (
        coalesce_for_sketches(rows)
        .groupBy(*by)
        .agg(*alias_columns(n_rows=F.count(value), quantiles=sketch))
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), "quantiles")
    return group_stats.select(
        *by, "n_rows", F.inline(pairs).alias("pct", value)
    ).select(*by, "pct", "n_rows", value)


def mean_and_median(
    rows: DataFrame, by: Sequence[str], value: str, bounds: Lookup | None = None
) -> DataFrame:
    """Compute ``n_rows``, ``mean`` and exact ``median`` per group. Values must be finite.

    Spark's built-in ``median`` collects a whole group in one task. This uses sketches to narrow the
    bounds around the median, about 300-fold per pass, until few enough values remain to sort.
    Values outside the bounds are then clamped, which does not change the median.

    Pass ``bounds`` to skip the first pass if :func:`median_bounds` has already been aggregated.
    """
    rows = rows.select(*by, F.col(value).cast("double").alias("value"))

    def narrow_bounds(groups: GroupedData, *current_bounds: Column) -> Lookup:
        bounds_df = groups.agg(median_bounds("value", *current_bounds)).select(
            *by, "middle"
        )
        return Lookup(materialize(bounds_df), by)

    bounds = bounds or narrow_bounds(coalesce_for_sketches(rows).groupBy(*by))
    while True:
        joined_df = bounds.join(rows).select(*by, "value", "middle.*")
        if bounds.table.where(
            F.col("middle.most_inside") > MAX_SORTED_VALUES
        ).isEmpty():
            break
        bound_cols = F.col("low"), F.col("high")
        bounds = narrow_bounds(
            coalesce_for_sketches(joined_df).groupBy(*by, *bound_cols), *bound_cols
        )

    clamped_value = clamp("value", "low", "high").alias("value")
    value_counts = joined_df.groupBy(*by, "n_rows", "mean", clamped_value).agg(
        F.count("*").alias("copies")
    )
    cumulative_count = F.sum("copies").over(Window.partitionBy(*by).orderBy("value"))
    lower, upper = (
        F.min(F.when(F.col("reached") >= position, F.col("value")))
        for position in _middle_positions(F.col("n_rows"))
    )
    groups = value_counts.withColumn("reached", cumulative_count).groupBy(
        *by, "n_rows", "mean"
    )
    return groups.agg((lower / 2 + upper / 2).alias("median"))


def _middle_positions(n_rows: Column) -> tuple[Column, Column]:
    midpoint = (n_rows + 1) / 2
    return F.floor(midpoint), F.ceil(midpoint)


def _quantile_grid(value: Column) -> Column:
    # Parse a single string so that Spark does not repeatedly analyse a thousand literals.
    fractions = ",".join(str(step / _GRID_STEPS) for step in range(_GRID_STEPS + 1))
    grid = F.split(F.lit(fractions), ",").cast("array<double>")
    return F.percentile_approx(value, grid, SKETCH_ACCURACY)


def median_bounds(
    value: ColumnOrName,
    low: Column | float = -math.inf,
    high: Column | float = math.inf,
) -> Column:
    """Aggregate a group's row count, mean and tighter median bounds into a ``middle`` struct.

    ``most_inside`` is an upper bound on the number of values between the new ``low`` and ``high``.
    """
    value = as_column(value)
    low = F.lit(low)
    high = F.lit(high)
    value_in_bounds = F.when((value > low) & (value < high), value)
    n_below = F.count_if(value <= low)
    n_inside = F.count(value_in_bounds)
    grid = _quantile_grid(value_in_bounds)
    lower, upper = (
        F.try_divide((position - n_below) * _GRID_STEPS, n_inside)
        for position in _middle_positions(F.count("*"))
    )
    low_step = clamp(F.floor(lower) - _MARGIN_STEPS, F.lit(-1), F.lit(_GRID_STEPS))
    high_step = clamp(F.ceil(upper) + _MARGIN_STEPS, F.lit(0), F.lit(_GRID_STEPS + 1))
    fields = alias_columns(
        n_rows=F.count("*"),
        mean=F.avg(value),
        low=F.coalesce(F.get(grid, low_step.cast("int")), low),
        high=F.coalesce(F.get(grid, high_step.cast("int")), high),
        most_inside=n_inside * (high_step - low_step + 1) / _GRID_STEPS,
    )
    return F.struct(*fields).alias("middle")
