"""Chains of fitted stages, which are applied, saved and loaded as one model."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import run_concurrently
from epitally.models.features import CategoryIndex, Scaler
from epitally.models.trees import TreeModel
from epitally.storage import FreshFolder, join_path, read_json, write_json

Stage = CategoryIndex | Scaler | TreeModel

_STAGE_KINDS = {
    stage_cls.__name__: stage_cls for stage_cls in (CategoryIndex, Scaler, TreeModel)
}
_MANIFEST_FILE = "model.json"


@dataclass(frozen=True)
class ModelChain:
    """Fitted stages in the order they are applied."""

    stages: Sequence[Stage]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df

    @property
    def encoder(self) -> "ModelChain":
        """The preprocessing stages: all but the last."""
        return ModelChain(self.stages[:-1])

    @property
    def regressor(self) -> Stage:
        return self.stages[-1]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save all stages. An existing model at ``path`` stays active until all are written."""
        folder = FreshFolder(spark, path, "stages")
        subdirs = [
            join_path(folder.name, str(position))
            for position in range(len(self.stages))
        ]
        stages = list(zip(self.stages, subdirs))
        run_concurrently(
            spark,
            [
                partial(stage.save, spark, join_path(path, subdir))
                for stage, subdir in stages
            ],
        )
        manifest = [
            {"kind": type(stage).__name__, "folder": subdir} for stage, subdir in stages
        ]
        write_json(spark, join_path(path, _MANIFEST_FILE), manifest)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ModelChain":
        loaders = [
            partial(
                _STAGE_KINDS[entry["kind"]].load,
                spark,
                join_path(path, entry["folder"]),
            )
            for entry in read_json(spark, join_path(path, _MANIFEST_FILE))
        ]
        return cls(run_concurrently(spark, loaders))


def fit_chain(
    train_df: DataFrame, steps: Sequence[Callable[[DataFrame], Stage]]
) -> ModelChain:
    """Fit each step on the training data as transformed by the preceding stages."""
    stages: list[Stage] = []
    for step in steps:
        if stages:
            train_df = stages[-1].transform(train_df)
        stages.append(step(train_df))
    return ModelChain(stages)
