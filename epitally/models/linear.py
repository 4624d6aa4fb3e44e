"""Ridge and elastic-net regression.

The objective matches MLlib's ``LinearRegression`` with an intercept and standardised features.
:class:`~epitally.models.moments.Moments` are sufficient statistics for it, so Spark scans the data
once regardless of how many hyperparameter settings, folds or weeks are fitted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.execution import materialize, create_small_dataframe
from epitally.functions.columns import alias_columns
from epitally.functions.errors import squared_error
from epitally.functions.numeric import steady_mean, has_multiple_values
from epitally.models.features import check_label_leakage
from epitally.models.moments import Moments, collect_moments_by_group
from epitally.operators.lookup import Lookup, join_lookup

LINEAR_FEATURES = ("deaths", "lat", "lon")
RIDGE_PENALTY = 0.1

# An MSE derived from moments is prone to catastrophic cancellation. Below this fraction of the
# label variance it has too few significant digits, so it is recomputed from the rows.
_RESOLUTION = 1e-6


class ElasticNetPenalty(NamedTuple):
    """Regularisation strength and L1 ratio (0 is ridge, 1 is lasso)."""

    strength: float = RIDGE_PENALTY
    l1_share: float = 0.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, on the original feature scale."""

    intercept: float | None
    coefficients: Mapping[str, float]

    def prediction(self) -> Column:
        terms = (F.col(feature) * coef for feature, coef in self.coefficients.items())
        return sum(terms, F.lit(self.intercept).cast("double"))

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        return rows.withColumn(output, self.prediction())


# Returned when the training set is empty. Always predicts null.
UNFITTED = LinearModel(None, {})


def fit_linear(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    penalty: ElasticNetPenalty = ElasticNetPenalty(),
    allow_leakage: bool = False,
) -> LinearModel:
    """Fit a single linear model. All feature and label values must be finite."""
    check_label_leakage(features, label, allow_leakage)
    moments = collect_moments_by_group(train, F.lit(True), [*features, label]).get(True)
    return solve_elastic_net(moments, penalty)


def solve_elastic_net(
    moments: Moments | None, penalty: ElasticNetPenalty = ElasticNetPenalty()
) -> LinearModel:
    """Regress the last column of ``moments`` on the others. Constant features get coefficient 0."""
    if moments is None:
        return UNFITTED
    feature_stddev = moments.deviation[:-1]
    label_stddev = moments.deviation[-1]
    coefs = np.zeros(len(feature_stddev))
    varying = np.flatnonzero(feature_stddev)
    if varying.size and label_stddev > 0:
        scale = feature_stddev[varying]
        ridge = penalty.strength * (1 - penalty.l1_share) / label_stddev
        correlation = moments.covariance[np.ix_(varying, varying)] / np.outer(
            scale, scale
        )
        gram = correlation + ridge * np.eye(varying.size)
        target = moments.covariance[varying, -1] / scale
        coefs[varying] = (
            _solve_active_set(gram, target, penalty.strength * penalty.l1_share) / scale
        )
    intercept = moments.mean[-1] - coefs @ moments.mean[:-1]
    return LinearModel(
        float(intercept), dict(zip(moments.columns[:-1], coefs.tolist()))
    )


def _solve_active_set(gram: np.ndarray, target: np.ndarray, l1: float) -> np.ndarray:
    """Minimise ``w'Gw/2 - t'w + l1*|w|`` using an active-set method.

    Fixing the signs of the weights gives a linear system, so a few solves reach the exact
    minimum, even for nearly collinear features where descent methods converge slowly.
    """
    weights = np.zeros(len(target))
    signs = np.zeros(len(target))
    seen_signs = set()
    while tuple(signs) not in seen_signs:
        seen_signs.add(tuple(signs))
        neg_gradient = np.where(signs == 0, target - gram @ weights, 0.0)
        entering = np.argmax(np.abs(neg_gradient))
        if abs(neg_gradient[entering]) <= l1:
            break
        signs[entering] = np.sign(neg_gradient[entering])
        while True:
            active = signs != 0
            candidate = np.zeros(len(target))
            system = gram[np.ix_(active, active)], (target - l1 * signs)[active]
            candidate[active] = np.linalg.lstsq(*system, rcond=None)[0]
            sign_flips = np.flatnonzero(candidate * signs < 0)
            if not sign_flips.size:
                break
            steps = weights[sign_flips] / (weights[sign_flips] - candidate[sign_flips])
            weights += steps.min() * (candidate - weights)
            weights[sign_flips[steps.argmin()]] = signs[sign_flips[steps.argmin()]] = 0
        weights = candidate
    return weights


def penalty_cost(
    model: LinearModel, moments: Moments, penalty: ElasticNetPenalty
) -> float:
    """Return the regularisation term, which the objective adds to half the MSE."""
    if moments.deviation[-1] == 0:
        return 0.0
    weights = np.array(list(model.coefficients.values())) * moments.deviation[:-1]
    l1 = np.abs(weights).sum()
    l2 = weights @ weights / (2 * moments.deviation[-1])
    return float(
        penalty.strength * (penalty.l1_share * l1 + (1 - penalty.l1_share) * l2)
    )


class FoldedDataset:
    """A dataset split into a few groups, such as folds or weeks, for training and validation."""

    def __init__(
        self, rows: DataFrame, group_col: Column, features: Sequence[str], label: str
    ):
        self._rows = rows.select(
            group_col.alias("_part"), *dict.fromkeys([*features, label])
        )
        self._features, self._label = features, label
        self.parts = collect_moments_by_group(
            self._rows, F.col("_part"), [*features, label]
        )

    def mean_squared_errors(
        self, trials: Sequence[tuple[Any, LinearModel]]
    ) -> list[float]:
        """Return the MSE of each ``(group, model)`` pair, evaluating the model on that group."""
        errors = [
            _mse_from_moments(model, self.parts[group]) for group, model in trials
        ]
        imprecise_trials = [
            (group, trial_id, model.intercept, list(model.coefficients.values()))
            for trial_id, (group, model) in enumerate(trials)
            if errors[trial_id] < _RESOLUTION * self.parts[group].deviation[-1] ** 2
        ]
        if imprecise_trials:
            for trial_id, mse in self._measure(imprecise_trials).collect():
                errors[trial_id] = mse
        return errors

    def _measure(self, trials: list[tuple]) -> DataFrame:
        group_type = dict(self._rows.dtypes)["_part"]
        schema = (
            f"_part {group_type}, _trial int, _intercept double, _slopes array<double>"
        )
        models = create_small_dataframe(self._rows.sparkSession, trials, schema)
        terms = (
            F.col(name) * F.col("_slopes")[i] for i, name in enumerate(self._features)
        )
        error = squared_error(self._label, sum(terms, F.col("_intercept")))
        return (
            Lookup(models, ["_part"])
            .join(self._rows)
            .groupBy("_trial")
            .agg(F.avg(error))
        )


def _mse_from_moments(model: LinearModel, moments: Moments) -> float:
    residual_coefs = np.array([*model.coefficients.values(), -1.0])
    bias = model.intercept + residual_coefs @ moments.mean
    return float(
        max(residual_coefs @ moments.covariance @ residual_coefs, 0.0) + bias**2
    )


def fit_ridge_by_group(
    rows: DataFrame,
    by: Sequence[str],
    feature: str,
    label: str,
    strength: float = RIDGE_PENALTY,
) -> DataFrame:
    """Fit a single-feature ridge regression per group.

    Returns ``n_rows``, ``intercept``, ``slope`` and ``rmse`` for each group. The closed-form
    solution uses only aggregates, so it scales to any number of groups of any size.
    """
    x_variance = F.var_pop(feature)
    y_variance = F.when(has_multiple_values(label), F.var_pop(label)).otherwise(0)
    covariance = F.covar_pop(feature, label)
    ridge_variance = x_variance * (
        1 + F.try_divide(F.lit(strength), F.sqrt(y_variance))
    )
    slope = F.when(
        has_multiple_values(feature) & has_multiple_values(label),
        F.try_divide(covariance, ridge_variance),
    )
    slope = slope.otherwise(0.0)
    mse = y_variance - slope * (2 * covariance - slope * x_variance)
    fits = materialize(
        rows.groupBy(*by).agg(
            *alias_columns(
                n_rows=F.count("*"),
                intercept=steady_mean(label) - slope * F.avg(feature),
                slope=slope,
                error=F.when(mse >= _RESOLUTION * y_variance, mse),
            )
        )
    )

    imprecise_fits = fits.where(F.col("error").isNull()).select(
        *by, "intercept", "slope"
    )
    if not imprecise_fits.isEmpty():
        prediction = F.col("intercept") + F.col("slope") * F.col(feature)
        scored = Lookup(imprecise_fits, by).join(rows.select(*by, feature, label))
        direct_mse = F.avg(squared_error(label, prediction))
        recomputed = scored.groupBy(*by).agg(direct_mse.alias("measured"))
        fits = join_lookup(fits, recomputed, by, "left")
        fits = fits.withColumn("error", F.coalesce("error", "measured"))
    return fits.select(
        *by, "n_rows", "intercept", "slope", F.sqrt("error").alias("rmse")
    )
