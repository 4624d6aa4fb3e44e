"""Histograms over all rows, with bin edges derived from each group's value range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.functions.errors import identity_line_extent
from epitally.functions.numeric import clamp, has_multiple_values
from epitally.operators.lookup import join_lookup

DEFAULT_BINS = 30


def histogram(
    df: DataFrame, by: Sequence[str], value: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Count each group's finite values in equal-width bins, with a density that integrates to 1.

    Bins include their lower edge, and the last also includes its upper edge. Empty bins are
    returned. A group with a single distinct value gets a range of width 1 centred on that value.
    """
    ranges = df.groupBy(*by).agg(value_range(value))
    return count_in_bins(
        join_lookup(df.select(*by, value), ranges, by), by, value, bins
    )


def value_range(value: str) -> Column:
    """Aggregate a group's histogram bounds and row count into a ``range`` struct."""
    padding = F.when(has_multiple_values(value), 0.0).otherwise(0.5)
    fields = alias_columns(
        low=F.min(value) - padding, high=F.max(value) + padding, n_group=F.count("*")
    )
    return F.struct(*fields).alias("range")


def count_in_bins(
    df: DataFrame, by: Sequence[str], value: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute the :func:`histogram` of rows already joined to their group's :func:`value_range`."""
    group_cols = [*by, "low", "high", "n_group"]
    bin_width = (F.col("high") - F.col("low")) / bins

    def bin_edge(bin_index: Column) -> Column:
        return F.col("low") + bin_index * bin_width

    # Binary search over the output bin edges; dividing by the width misplaces values on an edge.
    binned_df = df.select(*by, value, "range.*").withColumn("bin", F.lit(0))
    for power in reversed(range((bins - 1).bit_length())):
        candidate_bin = F.col("bin") + 2**power
        should_advance = (candidate_bin < bins) & (
            F.col(value) >= bin_edge(candidate_bin)
        )
        binned_df = binned_df.withColumn(
            "bin", F.when(should_advance, candidate_bin).otherwise(F.col("bin"))
        )

    non_empty_bins = binned_df.groupBy(*group_cols, "bin").count()
    counts_by_bin = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    all_bins = (
        non_empty_bins.groupBy(*group_cols)
        .agg(counts_by_bin.alias("counts"))
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    )
    bin_index = F.col("bin")
    n_rows = F.coalesce(F.try_element_at("counts", bin_index), F.lit(0))
    return all_bins.select(
        *by,
        "bin",
        *alias_columns(
            bin_low=bin_edge(bin_index),
            bin_high=F.when(bin_index < bins - 1, bin_edge(bin_index + 1)).otherwise(
                F.col("high")
            ),
            n_rows=n_rows,
            density=F.try_divide(n_rows, F.col("n_group") * bin_width),
        ),
    )


def prediction_grid(
    predictions: DataFrame, by: Sequence[str] = ("model",), cells: int = DEFAULT_BINS
) -> DataFrame:
    """Count finite predictions on a square grid of actual versus predicted values.

    The grid runs from the origin to the group's ``line_end``; negative values fall in cell 0.
    """
    extents = predictions.groupBy(*by).agg(identity_line_extent().alias("line_end"))
    line_end = F.col("line_end")

    def cell_index(name: str) -> Column:
        position = clamp(F.col(name) / line_end * cells, F.lit(0), F.lit(cells - 1))
        return F.when(line_end > 0, position.cast("int")).otherwise(0)

    return (
        join_lookup(predictions.select(*by, "actual", "prediction"), extents, by)
        .groupBy(
            *by,
            *alias_columns(
                actual_cell=cell_index("actual"),
                predicted_cell=cell_index("prediction"),
            ),
        )
        .agg(*alias_columns(n_rows=F.count("*"), line_end=F.max(line_end)))
    )
