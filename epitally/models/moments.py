"""Sufficient statistics for linear models: counts, means and covariances."""

import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns


@dataclass(frozen=True)
class Moments:
    """Summary statistics of ``columns``. Adding two instances gives the pooled statistics."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    covariance: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @property
    def deviation(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for constant columns."""
        return np.sqrt(np.where(self.low < self.high, np.diag(self.covariance), 0.0))

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        w_self = self.count / count
        w_other = other.count / count
        delta = other.mean - self.mean
        return Moments(
            self.columns,
            count,
            self.mean + w_other * delta,
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )


def merge_moments(moments: Iterable[Moments]) -> Moments | None:
    """Pool the moments of several groups, or return ``None`` if the input is empty."""
    moments = list(moments)
    return reduce(operator.add, moments) if moments else None


def collect_moments_by_group(
    df: DataFrame, group_col: Column, columns: Sequence[str]
) -> dict[Any, Moments]:
    """Compute the moments of each group in a single pass.

    Results are collected to the driver, so the number of groups must not grow with the data.
    Use a low-cardinality key such as fold or week.
    """
    values = [F.col(name).cast("double") for name in columns]
    covariances = [
        F.covar_pop(a, b) for a, b in combinations_with_replacement(values, 2)
    ]
    agg_exprs = alias_columns(
        n_rows=F.count("*"),
        mean=F.array(*map(F.avg, values)),
        upper_triangle=F.array(*covariances),
        low=F.array(*map(F.min, values)),
        high=F.array(*map(F.max, values)),
    )

    def row_to_moments(row: Row) -> Moments:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = row.upper_triangle
        covariance += np.triu(covariance, 1).T
        mean, low, high = np.array([row.mean, row.low, row.high])
        return Moments(tuple(columns), row.n_rows, mean, covariance, low, high)

    group_stats = df.groupBy(group_col.alias("part")).agg(*agg_exprs).collect()
    return {
        row.part: row_to_moments(row)
        for row in sorted(group_stats, key=lambda row: row.part)
    }
