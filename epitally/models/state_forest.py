"""State model: a random forest that predicts a state's total cases from its aggregates.

Data is aggregated by state before splitting, so no rows of a held-out state leak into training.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.execution import run_concurrently, materialize
from epitally.functions.errors import absolute_error, r2, rmse
from epitally.models.chain import ModelChain, fit_chain
from epitally.models.features import (
    check_label_leakage,
    scaled,
    standardize,
    with_label,
)
from epitally.models.trees import fit_forest
from epitally.models.tuning import DEFAULT_FOLDS
from epitally.operators.places import STATE_FEATURES
from epitally.operators.predictions import union_prediction_sets
from epitally.operators.ranking import top_k, with_top_k_ranks
from epitally.operators.sampling import (
    DEFAULT_SEED,
    TEST,
    TRAIN,
    in_split,
    with_fold,
    with_train_test_split,
)


@dataclass(frozen=True)
class StateForestSettings:
    """Model columns and hyperparameters.

    The default features exclude anything derived from the case count, including its mean.
    """

    features: tuple[str, ...] = ("avg_lat", "avg_lon", "avg_deaths", "total_deaths")
    label: str = "total_confirmed"
    allow_leakage: bool = False
    trees: int = 50
    depth: int = 10
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        for label_col in (self.label, "label"):
            check_label_leakage(self.features, label_col, self.allow_leakage)


# All six state features, including the label: an upper bound on the leakage-free model's scores.
WITH_LEAKED_LABEL = StateForestSettings(features=STATE_FEATURES, allow_leakage=True)


def fit_state_forest(
    train: DataFrame, settings: StateForestSettings = StateForestSettings()
) -> ModelChain:
    """Fit the scaler and random forest on a DataFrame with one row per state."""
    fit_trees = partial(
        fit_forest,
        features=[scaled(feature) for feature in settings.features],
        label=settings.label,
        trees=settings.trees,
        depth=settings.depth,
        seed=settings.seed,
    )
    fit_scaler = partial(standardize, columns=settings.features)
    return fit_chain(train, [fit_scaler, fit_trees])


def hold_out_states(
    states: DataFrame,
    settings: StateForestSettings = StateForestSettings(),
    k: int = 10,
) -> DataFrame:
    """Fit on an 80% training split of the states and return predictions for all states.

    ``error_place`` ranks the ``k`` test states with the largest absolute error; ``rmse`` and ``r2``
    cover all test states. Predictions are null if the training split is empty.
    """
    states = materialize(
        with_train_test_split(
            with_label(states, settings.label), "state", settings.seed
        )
    )
    model = fit_state_forest(states.where(in_split(TRAIN)), settings)
    scored = materialize(_with_prediction_error(model.transform(states), "side"))

    test = scored.where(in_split(TEST) & F.col("prediction").isNotNull())
    top_errors = top_k(
        test, [F.desc("abs_error"), F.asc_nulls_last("state")], k, "error_place"
    )
    metrics = {
        "rmse": test.agg(rmse("label")).scalar(),
        "r2": test.agg(r2("label")).scalar(),
    }
    return with_top_k_ranks(scored, top_errors, ["state"], "error_place").withColumns(
        metrics
    )


def cross_validate_states(
    states: DataFrame,
    settings: StateForestSettings = StateForestSettings(),
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Return an out-of-fold prediction for every state."""
    labelled = with_label(states, settings.label)
    states = materialize(with_fold(labelled, "state", folds, settings.seed))

    def predict_fold(fold: int) -> DataFrame:
        model = fit_state_forest(states.where(F.col("fold") != fold), settings)
        return _with_prediction_error(
            model.transform(states.where(F.col("fold") == fold)), "fold"
        )

    jobs = [partial(predict_fold, fold) for fold in range(folds)]
    return union_prediction_sets(run_concurrently(states.sparkSession, jobs))


def _with_prediction_error(scored: DataFrame, split_col: str) -> DataFrame:
    error = absolute_error("label").alias("abs_error")
    return scored.select("state", "label", split_col, "prediction", error)
