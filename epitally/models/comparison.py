"""Compare three regression models of county case counts on the same train/test split."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from epitally.execution import run_concurrently
from epitally.models.features import check_label_leakage
from epitally.models.linear import LINEAR_FEATURES, LinearModel, solve_elastic_net
from epitally.models.trees import TreeModel, fit_forest
from epitally.models.tuning import tune_linear
from epitally.operators.cleaning import COMPARISON_RULE, CleaningRule
from epitally.operators.predictions import MODEL_CODES
from epitally.operators.sampling import with_train_test_split

COMPARISON_SEED = 1234

CandidateModels = Mapping[str, LinearModel | TreeModel]


@dataclass(frozen=True)
class ComparisonSettings:
    """Training settings. Rejects the label as a feature unless ``allow_leakage`` is set."""

    features: tuple[str, ...] = LINEAR_FEATURES
    label: str = "confirmed"
    allow_leakage: bool = False
    seed: int = COMPARISON_SEED

    def __post_init__(self):
        check_label_leakage(self.features, self.label, self.allow_leakage)

    @property
    def rule(self) -> CleaningRule:
        return COMPARISON_RULE.requiring(*self.features, self.label)


# Demonstrates the near-perfect scores caused by label leakage.
WITH_LEAKED_LABEL = ComparisonSettings(
    features=("confirmed", "deaths"), allow_leakage=True
)


def prediction_column(model: str) -> str:
    return f"pred_{MODEL_CODES[model]}"


def split_reports(reports: DataFrame, settings: ComparisonSettings) -> DataFrame:
    """Clean the reports and add their train/test assignment as ``side``."""
    return with_train_test_split(
        settings.rule.apply(reports), "report_id", settings.seed
    )


def fit_candidate_models(
    train_df: DataFrame, settings: ComparisonSettings
) -> CandidateModels:
    """Fit ridge regression, a random forest and a cross-validated elastic net, keyed by name."""
    fit_kwargs = {
        "features": settings.features,
        "label": settings.label,
        "seed": settings.seed,
        "allow_leakage": settings.allow_leakage,
    }
    fit_tasks = [
        partial(fit, train_df, **fit_kwargs) for fit in (fit_forest, tune_linear)
    ]
    forest, tuned = run_concurrently(train_df.sparkSession, fit_tasks)
    return dict(
        zip(
            MODEL_CODES,
            [solve_elastic_net(tuned.moments), forest, tuned.model],
            strict=True,
        )
    )


def add_model_predictions(df: DataFrame, models: CandidateModels) -> DataFrame:
    """Add one prediction column per model."""
    for name, model in models.items():
        df = model.transform(df, prediction_column(name))
    return df
