"""Fit the state-level forest on county reports and find the states with the largest errors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from epitally.models.state_forest import StateForestSettings, hold_out_states
from epitally.operators.cleaning import STATE_MODEL_RULE
from epitally.operators.places import state_features
from epitally.operators.predictions import preview
from epitally.operators.sampling import TEST, in_split
from epitally.sources.counties import read_county_reports


@dataclass(frozen=True)
class StateModelResult:
    """Each state's label, train/test split, prediction and error, with test metrics on each row."""

    states: DataFrame

    def show(self) -> None:
        """Print the test metrics, ten test predictions and the largest errors."""
        display_columns = ["state", "label", "prediction"]
        self.states.select("rmse", "r2").limit(1).show()
        preview(
            self.states.where(in_split(TEST)).select(*display_columns), ["state"]
        ).show(truncate=40)
        largest_errors_df = self.states.dropna(subset="error_place").orderBy(
            "error_place"
        )
        largest_errors_df.select("error_place", *display_columns, "abs_error").show(
            truncate=40
        )


def run(
    spark: SparkSession,
    source: str,
    settings: StateForestSettings = StateForestSettings(),
) -> StateModelResult:
    """Run the state model on the county reports at ``source``, in Parquet or CSV."""
    reports = read_county_reports(spark, source, ["state", *STATE_MODEL_RULE.required])
    return StateModelResult(hold_out_states(state_features(reports), settings))
