"""Equal-frequency binning based on exact value counts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from epitally.execution import cached, materialize
from epitally.functions.columns import alias_columns
from epitally.operators.lookup import join_lookup

BinEdges = Mapping[str, Sequence[float]]


def binned(column: str) -> str:
    return f"_bin_{column}"


def _is_number(column: str) -> Column:
    """Check that the value is neither null nor NaN, which Spark orders above infinity."""
    return F.col(column) <= math.inf


def with_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Add a zero-based bin index for each column. A value on an edge falls in the lower bin."""
    for column, column_edges in edges.items():
        if not column_edges:
            df = df.withColumn(binned(column), F.when(_is_number(column), 0))
            continue
        splits = [
            -math.inf,
            *(math.nextafter(edge, math.inf) for edge in column_edges),
            math.inf,
        ]
        df = Bucketizer(
            splits=splits, inputCol=column, outputCol=binned(column)
        ).transform(df)
        # The cast drops the metadata that would make trees treat bins as unordered categories.
        df = df.withColumn(binned(column), F.col(binned(column)).cast("int"))
    return df


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int, weight_col: str | None = None
) -> BinEdges:
    """Return up to ``n_bins - 1`` ascending edges per column, each midway between adjacent values.

    MLlib's trees choose the same split points from a sample; this uses every row, including
    duplicates. The values stay distributed, and only a few per bin are collected to the driver.
    ``weight_col`` optionally names a column of frequency weights, for pre-aggregated input.
    """
    with cached(
        _rank_distinct_values(
            df, columns, F.col(weight_col) if weight_col else F.lit(1)
        )
    ) as values:
        quantile = F.ceil(F.col("middle_row") * n_bins / F.col("all_rows")) - 1
        quantiles = values.groupBy("column", quantile.alias("quantile"))
        spans = quantiles.agg(
            *alias_columns(first=F.min("place"), last=F.max("place"))
        ).collect()
        starts = [
            _bin_starts([span for span in spans if span.column == col_idx], n_bins)
            for col_idx in range(len(columns))
        ]
        boundary_ranks = {
            rank
            for column_starts in starts
            for start in column_starts
            for rank in (start - 1, start)
        }
        boundary_rows = values.where(F.col("place").isin(boundary_ranks)).collect()
    value_at = {(row.column, row.place): row.value for row in boundary_rows}
    return {
        column: [
            _safe_midpoint(value_at[col_idx, start - 1], value_at[col_idx, start])
            for start in starts[col_idx]
        ]
        for col_idx, column in enumerate(columns)
    }


def _rank_distinct_values(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> DataFrame:
    """Return each column's distinct values with their zero-based rank (``place``) and row midrank.

    Running totals are computed in parallel per range partition, then offset by the totals of the
    preceding partitions.
    """
    value_array = F.array(*(F.col(column).cast("double") for column in columns))
    values = df.select(
        F.posexplode(value_array).alias("column", "value"), weight.alias("n_rows")
    )
    values = values.where(_is_number("value"))
    counts = values.groupBy("column", "value").agg(F.sum("n_rows").alias("n_rows"))
    ranges = counts.repartitionByRange("column", "value")
    ranges = materialize(ranges.withColumn("range", F.spark_partition_id()))

    keys = ["column", "range"]
    column_window = Window.partitionBy("column")
    sizes = ranges.groupBy(keys).agg(
        *alias_columns(n_values=F.count("*"), n_rows=F.sum("n_rows"))
    )
    offsets = alias_columns(
        values_before=F.sum("n_values").over(column_window.orderBy("range"))
        - F.col("n_values"),
        rows_before=F.sum("n_rows").over(column_window.orderBy("range"))
        - F.col("n_rows"),
        all_rows=F.sum("n_rows").over(column_window),
    )
    range_window = Window.partitionBy(keys).orderBy("value")
    ranks = alias_columns(
        place=F.col("values_before") + F.row_number().over(range_window) - 1,
        middle_row=F.col("rows_before")
        + F.sum("n_rows").over(range_window)
        - F.col("n_rows") / 2,
    )
    with_offsets = join_lookup(ranges, sizes.select(*keys, *offsets), keys)
    return with_offsets.select("column", "value", "all_rows", *ranks)


def _bin_starts(spans: Sequence[Row], n_bins: int) -> list[int]:
    """Return the ranks of the values that start a new bin, given each quantile's rank range.

    If a frequent value covers several quantiles, their bins are reassigned to the values after it.
    """
    n_values = max((span.last + 1 for span in spans), default=0)
    if n_values <= n_bins:
        return list(range(1, n_values))
    starts = [0]
    for quantile in range(1, n_bins):
        first = min(
            (span.first for span in spans if span.quantile >= quantile),
            default=n_values,
        )
        starts.append(max(first, starts[-1] + 1))
    return [start for start in starts if 0 < start < n_values]


def _safe_midpoint(lower: float, upper: float) -> float:
    midpoint = (lower + upper) / 2
    return midpoint if lower <= midpoint < upper else lower
