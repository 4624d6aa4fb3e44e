"""Streaming jobs over snapshot rows and scored rows.

These run the batch operators as streaming aggregations. A group's row count only increases, so
upserts use ``n_rows`` as the version column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.functions.dates import week_start
from epitally.operators.diagnostics import model_metrics
from epitally.operators.predictions import area_predictions, rank_areas
from epitally.operators.snapshot import region_summary
from epitally.sources.stored_table import StoredTable
from epitally.storage import join_path
from epitally.streaming.runtime import RunningJob, for_each_batch, upsert_to_table


def track_regions(
    snapshot: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain a table of totals, weekly change and mean fatality rate per region."""
    return upsert_to_table(
        region_summary(snapshot), ["who_region"], ["n_rows"], output, interval
    )


def track_model_metrics(
    predictions: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain a table of accuracy and bias per model and report week, for drift monitoring."""
    dated_df = predictions.where(F.col("report_date").isNotNull())
    weekly_df = model_metrics(dated_df, ["model", week_start().alias("week_start")])
    return upsert_to_table(
        weekly_df, ["model", "week_start"], ["n_rows"], output, interval
    )


def track_hotspots(
    predictions: DataFrame, output: str, interval: str | None = None
) -> RunningJob:
    """Maintain a table of the county with the highest mean prediction per model and state.

    The top county's mean can decrease, so the means of all areas are stored too. Each micro-batch
    upserts the changed areas and re-ranks only the affected states.
    """
    spark = predictions.sparkSession
    group_keys = ["model", "state"]
    areas, hotspots = (
        StoredTable(spark, join_path(output, name)) for name in ("areas", "table")
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        changed_keys = (
            areas.upsert(batch_df, [*group_keys, "county"], ["n_rows"])
            .select(group_keys)
            .distinct()
        )
        ranked_df = rank_areas(
            areas.read(within=changed_keys), ["county"], 1, group_keys
        )
        hotspots.upsert(ranked_df.drop("place"), group_keys)

    means_df = area_predictions(predictions, by=["model"])
    return RunningJob(
        for_each_batch(means_df, upsert_batch, output, interval), hotspots.read
    )
