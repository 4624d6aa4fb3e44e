"""Fit the hotspot model to rank areas, or save it to impute missing case counts later."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.models.chain import ModelChain
from epitally.models.hotspot import (
    HotspotSettings,
    evaluate_areas,
    fit_hotspot_model,
    loss_curve,
)
from epitally.operators.cleaning import CleaningRule, keep_finite
from epitally.operators.places import AREA
from epitally.operators.predictions import preview, project_predictions
from epitally.operators.sampling import TEST, TRAIN, in_split, with_train_test_split
from epitally.sources.counties import read_county_reports


@dataclass(frozen=True)
class HotspotResult:
    """A model fitted on the training split of ``rows``. Derived results are computed on demand."""

    rows: DataFrame
    model: ModelChain
    settings: HotspotSettings

    @property
    def train(self) -> DataFrame:
        return self.rows.where(in_split(TRAIN))

    @property
    def test(self) -> DataFrame:
        return self.rows.where(in_split(TEST))

    def predictions(self) -> DataFrame:
        scored_df = self.model.transform(self.rows)
        return project_predictions(
            scored_df, ["report_id", *AREA, "side"], self.settings.label
        )

    def areas(self) -> DataFrame:
        return evaluate_areas(
            self.train, self.model.transform(self.test), self.settings.label
        )

    def loss_curve(self) -> DataFrame:
        return loss_curve(self.model, self.rows, self.settings)

    def show(self) -> None:
        """Print the test RMSE, ten test predictions and the top areas by mean prediction."""
        areas = self.areas()
        areas.select("rmse", "baseline_rmse").limit(1).show()
        examples = self.model.transform(preview(self.test, ["report_id"]))
        examples.select(*AREA, self.settings.label, "prediction").show(truncate=40)
        top_areas = areas.dropna(subset="place").orderBy("place")
        top_areas.select("place", *AREA, "avg_predicted").show(truncate=40)


def read_valid_reports(
    spark: SparkSession, source: str, settings: HotspotSettings
) -> DataFrame:
    """Read the reports at ``source`` that have an area, a label and all of the model's inputs."""
    rule = CleaningRule(AREA).requiring(*settings.inputs, settings.label)
    return rule.apply(read_county_reports(spark, source, rule.required))


def run(
    spark: SparkSession, source: str, settings: HotspotSettings = HotspotSettings()
) -> HotspotResult:
    """Split the county reports at ``source`` (Parquet or CSV) and fit on the training set."""
    df = with_train_test_split(
        read_valid_reports(spark, source, settings), "report_id", settings.seed
    )
    return HotspotResult(
        df, fit_hotspot_model(df.where(in_split(TRAIN)), settings), settings
    )


def train_and_save(
    spark: SparkSession,
    source: str,
    model_dir: str,
    settings: HotspotSettings = HotspotSettings(),
) -> ModelChain:
    """Fit on all valid reports and save the categorical encoding, scaler and trees together."""
    model = fit_hotspot_model(read_valid_reports(spark, source, settings), settings)
    model.save(spark, model_dir)
    return model


def estimate_missing_counts(
    spark: SparkSession,
    source: str,
    model_dir: str,
    settings: HotspotSettings = HotspotSettings(),
) -> DataFrame:
    """Score reports that have a null case count, using a saved model.

    Reports with missing location names, or locations unseen during training, are also scored.
    """
    reports = read_county_reports(spark, source, [*settings.inputs, settings.label])
    unlabeled_df = keep_finite(
        reports.where(F.col(settings.label).isNull()), settings.numeric
    )
    scored_df = ModelChain.load(spark, model_dir).transform(unlabeled_df)
    return scored_df.select(*reports.columns, "prediction")
