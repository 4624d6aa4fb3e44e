"""Hotspot model: gradient-boosted trees that predict a county's cases from location and deaths."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.execution import (
    cached,
    run_concurrently,
    materialize,
    create_small_dataframe,
)
from epitally.functions.columns import alias_columns
from epitally.functions.errors import squared_error
from epitally.functions.numeric import steady_mean
from epitally.models.chain import ModelChain, fit_chain
from epitally.models.features import (
    check_label_leakage,
    index_categories,
    indexed,
    scaled,
    standardize,
)
from epitally.models.tally import FREQUENCY_COL
from epitally.models.trees import BOOSTED_TREES, fit_boosted, should_aggregate_by_bin
from epitally.operators.places import AREA
from epitally.operators.predictions import project_predictions, rank_areas
from epitally.operators.ranking import with_top_k_ranks
from epitally.operators.sampling import DEFAULT_SEED, TEST, TRAIN, in_split


@dataclass(frozen=True)
class HotspotSettings:
    """Model columns and hyperparameters. Rejects inputs that include the label."""

    numeric: tuple[str, ...] = ("lat", "lon", "deaths")
    categorical: tuple[str, ...] = AREA
    label: str = "confirmed"
    trees: int = BOOSTED_TREES
    depth: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        check_label_leakage(self.inputs, self.label)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    @property
    def features(self) -> tuple[str, ...]:
        """The numeric and category index columns.

        Indices are treated as continuous features, so ``maxBins`` does not limit cardinality.
        """
        return (*self.numeric, *map(indexed, self.categorical))


def fit_encoder(
    train: DataFrame, settings: HotspotSettings = HotspotSettings()
) -> ModelChain:
    """Fit only the preprocessing stages: category indexing and scaling."""
    fit_index = partial(index_categories, columns=settings.categorical)
    return fit_chain(
        train, [fit_index, partial(standardize, columns=settings.features)]
    )


def fit_hotspot_model(
    train: DataFrame, settings: HotspotSettings = HotspotSettings()
) -> ModelChain:
    """Fit the category index, scaler and gradient-boosted trees.

    Large inputs are never cached: their scaling statistics and bin edges come from value counts.
    """
    fit_trees = partial(
        fit_boosted,
        features=[scaled(feature) for feature in settings.features],
        label=settings.label,
        trees=settings.trees,
        depth=settings.depth,
        seed=settings.seed,
    )
    index = index_categories(train, settings.categorical)
    indexed_df = index.transform(train, is_train=True).select(
        *settings.features, settings.label
    )
    if should_aggregate_by_bin(max(index.named_rows.values())):
        value_counts = index.tally(train, settings.numeric)
        scaler = standardize(value_counts, settings.features, FREQUENCY_COL)
        tree_model = fit_trees(
            scaler.transform(indexed_df), tally=scaler.transform(value_counts)
        )
        return ModelChain([index, scaler, tree_model])
    with cached(indexed_df):
        chain = fit_chain(
            indexed_df, [partial(standardize, columns=settings.features), fit_trees]
        )
    return ModelChain([index, *chain.stages])


def evaluate_areas(
    train: DataFrame, scored_test: DataFrame, label: str, k: int = 10
) -> DataFrame:
    """Return one row per area with its test means, ranking the top ``k`` predictions in ``place``.

    ``rmse`` is the model's error over all test rows. ``baseline_rmse`` is the error of always
    predicting the training mean.
    """
    predictions = project_predictions(scored_test, AREA, label)
    train_labels = train.select(*AREA, F.col(label).cast("double").alias("learnt"))
    output_aggs = {
        "n_rows": F.count("*"),
        "n_test": F.count("actual"),
        "avg_actual": F.avg("actual"),
        "avg_predicted": steady_mean("prediction"),
    }
    rmse_aggs = alias_columns(
        learnt=F.sum("learnt"), error=F.avg(squared_error()), spread=F.var_pop("actual")
    )
    combined = predictions.unionByName(train_labels, allowMissingColumns=True)
    areas = materialize(
        combined.groupBy(*AREA).agg(*alias_columns(**output_aggs), *rmse_aggs)
    )

    def pooled_rmse(mse: Column) -> Column:
        return F.sqrt(F.try_divide(F.sum(mse * F.col("n_test")), F.sum("n_test")))

    # The per-area MSE of a constant prediction is the test label variance plus the squared bias.
    train_mean = areas.agg(
        F.try_divide(F.sum("learnt"), F.sum("n_rows") - F.sum("n_test"))
    ).first()[0]
    baseline_mse = F.col("spread") + F.pow(F.col("avg_actual") - F.lit(train_mean), 2)
    errors = areas.agg(pooled_rmse(F.col("error")), pooled_rmse(baseline_mse)).first()
    rmse, baseline = (F.lit(error).cast("double") for error in errors)
    ranked = with_top_k_ranks(
        areas, rank_areas(areas.dropna(subset="avg_predicted"), k=k), AREA
    )
    return ranked.select(
        *AREA, *output_aggs, "place", *alias_columns(rmse=rmse, baseline_rmse=baseline)
    )


def _suppress_rounding_increase(before: float, error: float) -> float:
    """Ignore an increase in error that is within floating-point tolerance.

    A tree with zero gain can appear to raise the error through rounding. Larger increases are kept.
    """
    return min(before, error) if math.isclose(before, error, rel_tol=1e-12) else error


def loss_curve(
    model: ModelChain, df: DataFrame, settings: HotspotSettings = HotspotSettings()
) -> DataFrame:
    """Return the train and test RMSE after each boosting iteration, splitting on ``side``."""

    def evaluate_split(split: str) -> list[float]:
        encoded = model.encoder.transform(df.where(in_split(split)))
        return model.regressor.staged_rmse(encoded, settings.label)

    jobs = [partial(evaluate_split, TRAIN), partial(evaluate_split, TEST), df.count]
    train_rmse, test_rmse, n_rows = run_concurrently(df.sparkSession, jobs)
    best_n_trees = test_rmse.index(min(test_rmse)) + 1 if test_rmse else None
    train_rmse = accumulate(train_rmse, _suppress_rounding_increase)
    iterations = zip_longest(range(1, settings.trees + 1), train_rmse, test_rmse)
    return create_small_dataframe(
        df.sparkSession,
        [
            (n_trees, n_rows, *errors, n_trees == best_n_trees)
            for n_trees, *errors in iterations
        ],
        "n_trees int, n_rows bigint, train_rmse double, test_rmse double, is_best boolean",
    )
