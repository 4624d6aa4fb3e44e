"""Pairwise model comparison on rows scored by both models, so skipped rows do not bias results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.functions.errors import absolute_error
from epitally.operators.predictions import filter_finite_predictions

# Maximum number of models to pivot; above this, the comparison uses a self-join.
MAX_MODEL_COLUMNS = 64


def compare_models_pairwise(predictions: DataFrame, key: str = "row_id") -> DataFrame:
    """Compute wins, ties and RMSE for each pair of models sharing a ``key``. Duplicates count once."""
    errors = filter_finite_predictions(predictions).select(
        key, "model", absolute_error().alias("error")
    )
    models = [
        row.model
        for row in errors.select("model").distinct().take(MAX_MODEL_COLUMNS + 1)
    ]
    if 0 < len(models) <= MAX_MODEL_COLUMNS:
        return _compare_by_pivot(errors, key, sorted(models))
    return _compare_by_self_join(errors.distinct(), key)


def _pairwise_aggregates(a: Column, b: Column) -> list[Column]:
    both_scored = a.isNotNull() & b.isNotNull()
    return alias_columns(
        n_shared=F.count_if(both_scored),
        a_wins=F.count_if(a < b),
        b_wins=F.count_if(a > b),
        n_ties=F.count_if(a == b),
        rmse_a=F.sqrt(F.avg(F.when(both_scored, a * a))),
        rmse_b=F.sqrt(F.avg(F.when(both_scored, b * b))),
    )


def _compare_by_pivot(errors: DataFrame, key: str, models: list[str]) -> DataFrame:
    """Pivot errors by model in one shuffle, then aggregate without expanding each key into pairs."""
    error_exprs = [
        F.max(F.when(F.col("model") == model, F.col("error"))) for model in models
    ]
    pivoted_df = errors.groupBy(key).agg(F.array(*error_exprs).alias("errors"))
    exploded_df = pivoted_df.select(
        "errors", F.posexplode("errors").alias("position", "own")
    )
    pair_stats = [
        F.struct(
            F.lit(model).alias("model_b"),
            *_pairwise_aggregates(F.col("own"), F.col("errors")[index])
        )
        for index, model in enumerate(models)
    ]
    return (
        exploded_df.groupBy("position")
        .agg(F.array(*pair_stats).alias("tallies"))
        .select(F.lit(models)[F.col("position")].alias("model_a"), F.inline("tallies"))
        .where((F.col("model_a") < F.col("model_b")) & (F.col("n_shared") > 0))
    )


def _compare_by_self_join(errors: DataFrame, key: str) -> DataFrame:
    """Self-join when there are too many models to pivot. Only pairs sharing a key are computed."""
    left_df = errors.toDF(key, "model_a", "a")
    right_df = errors.toDF(key, "model_b", "b")
    pairs = left_df.join(right_df, key).where(F.col("model_a") < F.col("model_b"))
    return pairs.groupBy("model_a", "model_b").agg(
        *_pairwise_aggregates(F.col("a"), F.col("b"))
    )
