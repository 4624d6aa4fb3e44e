"""Grid search, cross-validation and backtesting for linear models, each in a single data pass."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.execution import create_small_dataframe
from epitally.functions.dates import week_start
from epitally.models.features import check_label_leakage
from epitally.models.linear import (
    LinearModel,
    FoldedDataset,
    ElasticNetPenalty,
    penalty_cost,
    solve_elastic_net,
)
from epitally.models.moments import Moments, merge_moments
from epitally.operators.sampling import DEFAULT_SEED, with_fold

# Default parameter grid, from strongest to weakest regularisation. Ties go to the earlier entry.
PENALTY_GRID = tuple(
    ElasticNetPenalty(strength, l1_ratio)
    for strength in (0.1, 0.01, 0.001)
    for l1_ratio in (0.8, 0.5, 0.2)
)
DEFAULT_FOLDS = 5

FOLD_SCORES_SCHEMA = (
    "penalty double, l1_share double, fold int, n_rows bigint, n_fold bigint, "
    "fold_rmse double, mean_rmse double, is_best boolean"
)


def _r2(mse: float, moments: Moments) -> float | None:
    variance = float(moments.deviation[-1] ** 2)
    return 1 - mse / variance if variance else None


def coefficient_table(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    grid: Sequence[ElasticNetPenalty],
) -> DataFrame:
    """Fit on the full dataset and return coefficients, metrics and objective value per penalty."""
    dataset = FoldedDataset(df, F.lit(True), features, label)
    fits = [
        (group, moments, penalty, solve_elastic_net(moments, penalty))
        for group, moments in dataset.parts.items()
        for penalty in grid
    ]
    errors = dataset.mean_squared_errors(
        [(group, model) for group, _, _, model in fits]
    )
    results = [
        (
            *penalty,
            moments.count,
            model.intercept,
            *model.coefficients.values(),
            math.sqrt(mse),
            _r2(mse, moments),
            mse / 2 + penalty_cost(model, moments, penalty),
        )
        for (_, moments, penalty, model), mse in zip(fits, errors)
    ]
    coef_schema = ", ".join(f"`coef_{feature}` double" for feature in features)
    schema = (
        f"penalty double, l1_share double, n_rows bigint, intercept double, {coef_schema}, "
        "rmse double, r2 double, objective double"
    )
    return create_small_dataframe(df.sparkSession, results, schema)


@dataclass(frozen=True)
class LinearTuningResult:
    """The best penalty, its model refitted on all training data, and the per-fold scores.

    ``moments`` can be reused to fit further models without rescanning the data.
    """

    penalty: ElasticNetPenalty
    model: LinearModel
    scores: DataFrame
    moments: Moments | None


def tune_linear(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str = "report_id",
    grid: Sequence[ElasticNetPenalty] = PENALTY_GRID,
    folds: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
    allow_leakage: bool = False,
) -> LinearTuningResult:
    """Select the penalty with the lowest mean cross-validation RMSE, assigning folds by ``key``.

    A fold that is empty, or is the only non-empty fold, has no score and is excluded from the mean.
    """
    check_label_leakage(features, label, allow_leakage)
    dataset = FoldedDataset(
        with_fold(train, key, folds, seed), F.col("fold"), features, label
    )

    def merge_training_folds(test_fold: int) -> Moments | None:
        return merge_moments(
            moments for fold, moments in dataset.parts.items() if fold != test_fold
        )

    test_folds = list(dataset.parts) if len(dataset.parts) > 1 else []
    trials = [(penalty, fold) for penalty in grid for fold in test_folds]
    errors = dataset.mean_squared_errors(
        [
            (fold, solve_elastic_net(merge_training_folds(fold), penalty))
            for penalty, fold in trials
        ]
    )
    rmse = dict(zip(trials, map(math.sqrt, errors)))
    mean_rmse = {
        penalty: fmean(rmse[penalty, fold] for fold in test_folds)
        for penalty, _ in trials
    }
    best_penalty = min(grid, key=lambda penalty: mean_rmse.get(penalty, math.inf))

    fold_sizes = {fold: moments.count for fold, moments in dataset.parts.items()}
    scores = [
        (
            *penalty,
            fold,
            sum(fold_sizes.values()),
            fold_sizes.get(fold, 0),
            rmse.get((penalty, fold)),
            mean_rmse.get(penalty),
            penalty == best_penalty,
        )
        for penalty in grid
        for fold in range(folds)
    ]
    scores_df = create_small_dataframe(train.sparkSession, scores, FOLD_SCORES_SCHEMA)
    pooled_moments = merge_moments(dataset.parts.values())
    return LinearTuningResult(
        best_penalty,
        solve_elastic_net(pooled_moments, best_penalty),
        scores_df,
        pooled_moments,
    )


def weekly_backtest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    date_col: str = "report_date",
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
) -> DataFrame:
    """Run an expanding-window backtest: test each week with a model fitted on all earlier weeks."""
    dataset = FoldedDataset(
        df.where(F.col(date_col).isNotNull()), week_start(date_col), features, label
    )
    test_weeks = list(dataset.parts)[1:]
    train_moments = dict(zip(test_weeks, accumulate(dataset.parts.values())))
    errors = dataset.mean_squared_errors(
        [
            (week, solve_elastic_net(train_moments[week], penalty))
            for week in train_moments
        ]
    )
    results = [
        (
            week,
            moments.count,
            dataset.parts[week].count,
            math.sqrt(mse),
            _r2(mse, dataset.parts[week]),
        )
        for (week, moments), mse in zip(train_moments.items(), errors)
    ]
    schema = "week_start date, n_train bigint, n_test bigint, rmse double, r2 double"
    return create_small_dataframe(df.sparkSession, results, schema)
