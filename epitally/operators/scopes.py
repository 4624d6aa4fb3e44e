"""Per-group and world-level aggregation in a single scan."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

WORLD = "world"


def group_with_world_total(df: DataFrame, group_col: str, scope: str) -> GroupedData:
    """Group by ``group_col``, labelled ``scope``, and add a grand total group labelled ``world``.

    Unlike ``rollup``, this produces the world group even for empty input. That group always
    includes a placeholder row of nulls, so count a column rather than ``*``.
    """
    scoped = df.withColumn("scope", F.explode(F.lit([scope, WORLD])))
    scoped = scoped.withColumn(
        group_col, F.when(F.col("scope") == scope, F.col(group_col))
    )
    world_placeholder = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(WORLD).alias("scope")
    )
    return scoped.unionByName(world_placeholder, allowMissingColumns=True).groupBy(
        "scope", group_col
    )
