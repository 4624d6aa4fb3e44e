"""Clean raw county reports into one CSV directory, then fit the state and hotspot models on it."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epitally.execution import run_concurrently
from epitally.jobs import hotspot_model, loading, state_model
from epitally.models.state_forest import StateForestSettings
from epitally.operators.cleaning import COMPARISON_RULE
from epitally.operators.places import AREA
from epitally.operators.predictions import mark_preview, project_predictions, tag_model
from epitally.operators.sampling import TEST, in_split
from epitally.sources.schemas import COUNTY_CSV

_CLEANING_RULE = COMPARISON_RULE.requiring("lat", "lon")


@dataclass(frozen=True)
class CleanedModelsResult:
    """Results of the state random forest and hotspot model, fitted on the same cleaned reports."""

    by_state: state_model.StateModelResult
    by_county: hotspot_model.HotspotResult

    def predictions(self) -> DataFrame:
        """Return predictions for every state and report; ``shown`` flags the preview rows."""
        states = project_predictions(self.by_state.states, ["state", "side"], "label")
        states = mark_preview(
            tag_model(states, "state_forest"), in_split(TEST), ["state"]
        )
        reports = tag_model(self.by_county.predictions(), "hotspot")
        reports = mark_preview(reports, in_split(TEST), ["report_id"])
        combined_df = reports.unionByName(states, allowMissingColumns=True)
        return combined_df.select(
            "model", *AREA, "actual", "side", "prediction", "shown"
        )

    def show(self) -> None:
        """Print each model's test metrics, ten sample predictions and top-ten ranking."""
        self.by_state.show()
        self.by_county.show()


def run(
    spark: SparkSession,
    source: str,
    output: str,
    settings: StateForestSettings = StateForestSettings(),
) -> CleanedModelsResult:
    """Write complete reports with coordinates to ``output``, then fit both models on that CSV."""
    path = loading.write_clean_counties(
        spark, source, output, _CLEANING_RULE.apply, COUNTY_CSV
    )
    training_jobs = [
        partial(state_model.run, spark, path, settings),
        partial(hotspot_model.run, spark, path),
    ]
    return CleanedModelsResult(*run_concurrently(spark, training_jobs))
