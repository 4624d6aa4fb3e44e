"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.llm.runtime import salted_join, materialize_to_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its root ``class_id``, the smallest id in its component.

    ``edges`` is a materialized table of edges from ``doc_id`` to a smaller ``parent``. Each
    iteration is materialized too, and the iteration count is logarithmic in the component size.
    """
    while True:
        as_child = edges.select(
            *alias_columns(node="doc_id", lowest="parent", is_child=F.lit(True))
        )
        as_parent = edges.select(
            *alias_columns(node="parent", lowest="parent", is_child=F.lit(False))
        )
        nodes = (
            as_child.union(as_parent)
            .groupBy(F.col("node").alias("parent"))
            .agg(
                *alias_columns(
                    lowest=F.min("lowest"),
                    n_children=F.count_if(~F.col("is_child")),
                    is_settled=F.min("lowest") == F.max("lowest"),
                )
            )
        )
        nodes = materialize_to_scratch(nodes, "component-nodes")
        if nodes.agg(F.count_if(~F.col("is_settled"))).first()[0] == 0:
            non_roots = nodes.where(F.col("lowest") < F.col("parent"))
            return non_roots.select(*alias_columns(doc_id="parent", class_id="lowest"))

        # Large-star: connect each child to the minimum id in its parent's neighbourhood.
        large_star = salted_join(edges, nodes, "parent", "n_children").select(
            "doc_id", "lowest"
        )
        # Small-star: connect each node and its other parents to its minimum parent.
        with_min_parent = large_star.withColumn(
            "parent", F.min("lowest").over(Window.partitionBy("doc_id"))
        )
        child_id = F.coalesce(F.nullif("lowest", "parent"), "doc_id")
        edges = materialize_to_scratch(
            with_min_parent.select(child_id.alias("doc_id"), "parent").distinct(),
            "component-links",
        )
