"""Per-column value counts.

A value counts table has the input columns plus :data:`FREQUENCY_COL`. Each row populates one input
column and leaves the others null. These counts are sufficient for scaling and binning, so neither
needs its own scan of the source data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.execution import materialize

FREQUENCY_COL = "_times"


def compute_value_counts(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the per-column value counts and the total row count, computed in a single pass."""
    grouping_sets = [[column] for column in columns] or [[]]
    counts = materialize(
        df.groupingSets(grouping_sets, *columns).agg(F.count("*").alias(FREQUENCY_COL))
    )
    return counts, (counts.agg(F.sum(FREQUENCY_COL)).first()[0] or 0) // len(
        grouping_sets
    )
