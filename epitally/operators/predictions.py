"""Building and ranking prediction sets with ``model``, ``actual`` and ``prediction`` columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epitally.execution import materialize
from epitally.functions.columns import alias_columns, translate
from epitally.functions.errors import absolute_error, residual
from epitally.functions.numeric import steady_mean
from epitally.operators.cleaning import drop_incomplete, keep_finite
from epitally.operators.lookup import join_lookup
from epitally.operators.places import AREA
from epitally.operators.ranking import filter_top_k_candidates, top_k_per_group

# The compared models and their short codes. Ties are broken in favour of the model listed first.
MODEL_CODES = {
    "Linear Regression": "lr",
    "Random Forest": "rf",
    "Cross Validation": "cv",
}
MODEL_ORDER = tuple(MODEL_CODES)


def model_order(models: Sequence[str] = MODEL_ORDER) -> Column:
    """Return a sort key that orders ``models`` as listed, followed by all other models by name."""
    position = translate("model", {model: index for index, model in enumerate(models)})
    return F.struct(
        *alias_columns(position=F.coalesce(position, F.lit(len(models))), model="model")
    )


def project_predictions(
    scored_df: DataFrame,
    keys: Sequence[str],
    label: str,
    prediction: str = "prediction",
) -> DataFrame:
    """Select ``keys``, the label as ``actual``, and ``prediction`` from scored rows."""
    return scored_df.select(
        *keys, *alias_columns(actual=F.col(label).cast("double"), prediction=prediction)
    )


def tag_model(predictions: DataFrame, model: str) -> DataFrame:
    """Prepend a ``model`` name column so that prediction sets can be unioned."""
    return predictions.select(F.lit(model).alias("model"), "*")


def union_prediction_sets(prediction_sets: Iterable[DataFrame]) -> DataFrame:
    """Union tagged prediction sets by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, prediction_sets)


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where ``actual`` and ``prediction`` are both finite, so the error is defined."""
    return keep_finite(predictions, ["actual", "prediction"])


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add ``residual`` and ``abs_error``."""
    return predictions.withColumns(
        {"residual": residual(), "abs_error": absolute_error()}
    )


def preview(predictions: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """Return the first ``n`` rows, ordered by ``keys`` so that the preview is reproducible."""
    return predictions.orderBy(*(F.asc_nulls_last(key) for key in keys)).limit(n)


def preview_per_model(
    predictions: DataFrame, key: str = "row_id", n: int = 10
) -> DataFrame:
    """Return each model's first ``n`` distinct rows, ordered by an integer ``key``."""
    df = predictions.withColumn("_earliness", -1 - F.col(key))
    candidates = filter_top_k_candidates(
        df, ["model"], [key], "_earliness", n
    ).distinct()
    return top_k_per_group(candidates, ["model"], [key], n).select(*predictions.columns)


def mark_preview(
    predictions: DataFrame, condition: Column, keys: Sequence[str], n: int = 10
) -> DataFrame:
    """Add a ``shown`` flag for the :func:`preview` of the rows matching ``condition``.

    Duplicates of those rows that fall outside the preview are not flagged.
    """
    df = materialize(predictions.withColumn("_row", F.monotonically_increasing_id()))
    preview_ids = [
        row_id
        for (row_id,) in preview(df.where(condition), keys, n).select("_row").collect()
    ]
    return df.withColumn("shown", F.col("_row").isin(preview_ids)).drop("_row")


def largest_errors(
    predictions: DataFrame, keys: Sequence[str], k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` distinct rows by absolute error, overall or per group; ``keys`` break ties."""
    errors = filter_finite_predictions(predictions).withColumn(
        "abs_error", absolute_error()
    )
    order_by = [F.desc("abs_error"), *(F.asc_nulls_last(key) for key in keys)]
    return top_k_per_group(
        filter_top_k_candidates(errors, by, keys, "abs_error", k).distinct(),
        by,
        order_by,
        k,
    )


def area_predictions(
    predictions: DataFrame, keys: Sequence[str] = AREA, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows`` and ``avg_predicted`` per area with no missing keys. Supports streaming."""
    valid_df = drop_incomplete(keep_finite(predictions, ["prediction"]), keys)
    agg_exprs = alias_columns(
        n_rows=F.count("*"), avg_predicted=steady_mean("prediction")
    )
    return valid_df.groupBy(*by, *keys).agg(*agg_exprs)


def rank_areas(
    areas: DataFrame, keys: Sequence[str] = AREA, k: int = 10, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` areas by ``avg_predicted``, overall or per group."""
    return top_k_per_group(areas, by, [F.desc("avg_predicted"), *keys], k)


def hotspots(
    predictions: DataFrame,
    keys: Sequence[str] = AREA,
    k: int = 10,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` areas with the highest mean predicted case count."""
    return rank_areas(area_predictions(predictions, keys, by), keys, k, by)


def rank_actual_hotspots(
    predictions: DataFrame, keys: Sequence[str] = AREA, k: int = 10
) -> DataFrame:
    """Return each model's predicted rank for the top ``k`` areas by actual case count.

    A rank is one plus the count of higher-ranked areas, which avoids sorting all areas.
    """
    areas = materialize(
        drop_incomplete(filter_finite_predictions(predictions), keys)
        .groupBy("model", *keys)
        .agg(
            *alias_columns(
                avg_actual=steady_mean("actual"),
                avg_predicted=steady_mean("prediction"),
            )
        )
    )
    sort_key = F.struct((-F.col("avg_predicted")).alias("order"), *keys)
    actual_hotspots = top_k_per_group(
        areas, ["model"], [F.desc("avg_actual"), *keys], k, "actual_place"
    )
    targets = actual_hotspots.groupBy("model").agg(
        F.collect_list(F.struct("actual_place", sort_key.alias("target"))).alias(
            "targets"
        )
    )
    ranks = (
        join_lookup(areas, targets, ["model"])
        .select("model", sort_key.alias("standing"), F.inline("targets"))
        .where(F.col("standing") <= F.col("target"))
        .groupBy(
            "model", "actual_place", *(F.col("target")[key].alias(key) for key in keys)
        )
        .agg(F.count("*").alias("predicted_place"))
    )
    is_hit = (F.col("predicted_place") <= k).cast("double")
    return ranks.withColumn("hit_rate", F.avg(is_hit).over(Window.partitionBy("model")))
