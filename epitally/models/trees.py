"""Random forests and gradient-boosted trees from MLlib, on plain numeric columns.

All training rows are used, including duplicates. MLlib normally receives the rows and does its own
binning and resampling. Boosting makes about a hundred passes over its input, so large boosting
inputs are pre-aggregated by bin.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import cached, cores
from epitally.functions.columns import alias_columns
from epitally.functions.numeric import clamp
from epitally.models.bins import BinEdges, binned, compute_bin_edges, with_bins
from epitally.models.features import assemble_features, check_label_leakage
from epitally.models.tally import FREQUENCY_COL
from epitally.operators.sampling import DEFAULT_SEED
from epitally.storage import join_path, read_json, write_json

BOOSTED_TREES = 20
DEFAULT_BINS = 32
# Inputs above this row count are pre-aggregated by bin before boosting.
MAX_UNSUMMED_ROWS = 1_000_000

_LABEL = "_label"
_VECTOR = "_features"
_PREDICTION = "_prediction"
_COPIES = "_copies"
_DEALT = "_dealt"
_WEIGHT = "_weight"
_ENSEMBLES = {
    cls.__name__: cls for cls in (RandomForestRegressionModel, GBTRegressionModel)
}

# Each tree level runs as a Spark job, so partitions should be neither tiny nor too large to cache.
_MIN_ROWS_PER_TASK = 50_000
_MAX_ROWS_PER_TASK = 1_000_000
_COPIES_DEALT_TOGETHER = 1_000
# MLlib derives its split candidates only from a sample of about this many examples.
_MLLIB_SAMPLE = 10_000
_MEETINGS_PER_BIN = 30


class Labels(NamedTuple):
    """Minimum, maximum and mean of the training labels."""

    lowest: float
    highest: float
    mean: float


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble fitted on mean-centred labels. Predicts null if the training set was empty.

    Centring makes a tree with an empty bootstrap sample predict the mean rather than zero cases.
    If ``edges`` is set, the ensemble takes bin indices instead of raw feature values.
    """

    features: Sequence[str]
    labels: Labels | None
    ensemble: RandomForestRegressionModel | GBTRegressionModel | None
    edges: BinEdges | None = None

    def transform(self, rows: DataFrame, output: str = "prediction") -> DataFrame:
        if self.ensemble is None:
            return rows.withColumn(output, F.lit(None).cast("double"))
        scored = self.ensemble.transform(
            _with_feature_vector(rows, self.features, self.edges)
        )
        prediction = F.col(_PREDICTION) + self.labels.mean
        if isinstance(self.ensemble, RandomForestRegressionModel):
            # A forest averages labels, so only rounding can push a prediction outside their range.
            prediction = clamp(
                prediction, F.lit(self.labels.lowest), F.lit(self.labels.highest)
            )
        return scored.select(*rows.columns, prediction.alias(output))

    def importances(self) -> list[float]:
        """Return the normalised feature importances, or all zeros if no tree has a split."""
        if self.ensemble is None:
            return [0.0] * len(self.features)
        return self.ensemble.featureImportances.toArray().tolist()

    def staged_rmse(self, rows: DataFrame, label: str) -> list[float]:
        """Compute the RMSE after each boosting iteration in a single pass.

        Returns an empty list if the model is unfitted or ``rows`` is empty.
        """
        if self.ensemble is None:
            return []
        examples = _build_training_examples(
            rows, self.features, label, self.labels, self.edges
        )
        examples = examples.withColumn(_WEIGHT, F.lit(1.0))
        errors = self.ensemble.evaluateEachIteration(examples, "squared")
        return [math.sqrt(mse) for mse in errors if not math.isnan(mse)]

    def save(self, spark: SparkSession, path: str) -> None:
        model_type = None
        if self.ensemble is not None:
            model_type = type(self.ensemble).__name__
            self.ensemble.save(join_path(path, "ensemble"))
        metadata = {
            "kind": model_type,
            "features": list(self.features),
            "labels": self.labels,
        }
        write_json(
            spark, join_path(path, "trees.json"), metadata | {"edges": self.edges}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        metadata = read_json(spark, join_path(path, "trees.json"))
        if metadata["kind"] is None:
            return cls(metadata["features"], None, None)
        ensemble = _ENSEMBLES[metadata["kind"]].load(join_path(path, "ensemble"))
        return cls(
            metadata["features"],
            Labels(*metadata["labels"]),
            ensemble,
            metadata.get("edges"),
        )


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 20,
    depth: int = 5,
    bins: int = DEFAULT_BINS,
    seed: int = DEFAULT_SEED,
    allow_leakage: bool = False,
) -> TreeModel:
    """Fit a random forest, training each tree on its own bootstrap sample."""
    check_label_leakage(features, label, allow_leakage)
    forest = RandomForestRegressor(
        numTrees=trees, maxDepth=depth, maxBins=bins, seed=seed
    )
    return _fit_tree_model(forest, train, features, label)


def fit_boosted(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = BOOSTED_TREES,
    depth: int = 5,
    bins: int = DEFAULT_BINS,
    step: float = 0.1,
    seed: int = DEFAULT_SEED,
    allow_leakage: bool = False,
    tally: DataFrame | None = None,
) -> TreeModel:
    """Fit gradient-boosted trees with squared error loss.

    Above :data:`MAX_UNSUMMED_ROWS`, bin edges are computed from all rows instead of MLlib's random
    sample. If ``tally`` provides the features' value counts, the edges are computed from those and
    the training data is scanned only once.
    """
    check_label_leakage(features, label, allow_leakage)
    booster = GBTRegressor(
        maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=step, seed=seed
    )
    if tally is not None:
        edges = compute_bin_edges(tally, features, bins, FREQUENCY_COL)
    elif should_aggregate_by_bin(train.count()):
        edges = compute_bin_edges(train, features, bins)
    else:
        return _fit_tree_model(booster, train, features, label)
    return _fit_on_binned_cells(booster, train, features, label, edges)


def should_aggregate_by_bin(n_rows: int) -> bool:
    """Return whether an input of this size should be pre-aggregated by bin before boosting."""
    return n_rows > MAX_UNSUMMED_ROWS


def _with_feature_vector(
    rows: DataFrame, features: Sequence[str], edges: BinEdges | None
) -> DataFrame:
    if edges is not None:
        rows = with_bins(rows, edges)
        features = list(map(binned, features))
    return assemble_features(rows, features, output=_VECTOR)


def _build_training_examples(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    labels: Labels,
    edges: BinEdges | None = None,
) -> DataFrame:
    centred_label = (F.col(label) - labels.mean).alias(_LABEL)
    return _with_feature_vector(rows, features, edges).select(_VECTOR, centred_label)


def _compute_label_stats(
    df: DataFrame, n_rows: Column, total: Column, lowest: Column, highest: Column
) -> tuple[int | None, Labels]:
    # Round to single precision so that summation order does not affect the fitted trees.
    mean = clamp((total / n_rows).cast("float"), lowest, highest)
    n_rows, *stats = df.agg(n_rows, lowest, highest, mean).first()
    return n_rows, Labels(*stats)


def _fit_tree_model(
    regressor: RandomForestRegressor | GBTRegressor,
    train: DataFrame,
    features: Sequence[str],
    label: str,
) -> TreeModel:
    regressor.setParams(featuresCol=_VECTOR, labelCol=_LABEL, predictionCol=_PREDICTION)
    grouped = train.groupBy(*features, F.col(label).cast("double").alias(_LABEL))
    with cached(grouped.agg(F.count("*").alias(_COPIES))) as counts:
        total = F.sum(F.col(_LABEL) * F.col(_COPIES))
        n_rows, labels = _compute_label_stats(
            counts, F.sum(_COPIES), total, F.min(_LABEL), F.max(_LABEL)
        )
        if not n_rows:
            return TreeModel(features, None, None)
        expanded = _expand_and_repartition(
            counts, _num_partitions(train.sparkSession, n_rows)
        )
        with cached(
            _build_training_examples(expanded, features, _LABEL, labels)
        ) as examples:
            return TreeModel(features, labels, regressor.fit(examples))


def _fit_on_binned_cells(
    booster: GBTRegressor,
    train: DataFrame,
    features: Sequence[str],
    label: str,
    edges: BinEdges,
) -> TreeModel:
    """Fit boosted trees on cells: groups of rows that share the same bin for every feature.

    No split can separate the rows of a cell. Under squared error, its mean label weighted by its
    row count gives the same gains and leaves as the original rows. The number of cells is bounded
    by the number of bin combinations, regardless of input size.
    """
    booster.setParams(
        featuresCol=_VECTOR,
        labelCol=_LABEL,
        predictionCol=_PREDICTION,
        weightCol=_WEIGHT,
    )
    bin_cols = list(map(binned, edges))
    # Convert null labels to NaN so that MLlib rejects them; sum() would silently skip nulls.
    value = F.coalesce(F.col(label).cast("double"), F.lit(math.nan))
    agg_exprs = alias_columns(
        n_rows=F.count("*"),
        total=F.sum(value),
        lowest=F.min(value),
        highest=F.max(value),
    )
    with cached(with_bins(train, edges).groupBy(bin_cols).agg(*agg_exprs)) as cells:
        label_aggs = F.sum("n_rows"), F.sum("total"), F.min("lowest"), F.max("highest")
        _, labels = _compute_label_stats(cells, *label_aggs)
        n_copies = _examples_per_cell(cells, bin_cols, booster.getMaxBins())
        centred_label = (F.col("total") / F.col("n_rows") - labels.mean).alias(_LABEL)
        weight = (F.col("n_rows") / n_copies).alias(_WEIGHT)
        weighted = cells.select(
            *bin_cols, centred_label, weight, n_copies.alias(_COPIES)
        )
        n_partitions = _num_partitions_aligned_to_cores(
            train.sparkSession, weighted.agg(F.sum(_COPIES)).first()[0]
        )
        expanded = _expand_and_repartition(weighted, n_partitions, bin_cols)
        assembled = assemble_features(
            expanded, list(map(binned, features)), output=_VECTOR
        )
        with cached(assembled.select(_VECTOR, _LABEL, _WEIGHT)) as examples:
            return TreeModel(features, labels, booster.fit(examples), edges)


def _examples_per_cell(cells: DataFrame, bin_cols: Sequence[str], bins: int) -> Column:
    """Return the replication factor each cell needs for MLlib's sample to cover all its bins.

    A bin dominated by one high-volume location has many rows but so few cells that the sample
    would otherwise miss it.
    """
    bin_counts = (
        cells.select(F.posexplode(F.array(*bin_cols)))
        .groupBy("pos", "col")
        .count()
        .collect()
    )
    cells_per_bin = {
        (bin_cols[pos], int(bin_id)): count for pos, bin_id, count in bin_counts
    }
    n_cells = sum(cells_per_bin.values()) / len(bin_cols)
    sample_size = max(_MLLIB_SAMPLE, bins**2)
    min_per_bin = (
        _MEETINGS_PER_BIN * n_cells / sample_size if n_cells > sample_size else 1
    )

    def get_replication_factor(column: str) -> Column:
        factors = [
            math.ceil(min_per_bin / cells_per_bin.get((column, bin_id), min_per_bin))
            for bin_id in range(bins)
        ]
        return F.lit(factors)[F.col(column)]

    return F.greatest(F.lit(1), *map(get_replication_factor, bin_cols)).cast("long")


def _num_partitions(spark: SparkSession, n_rows: int) -> int:
    parallelism = min(cores(spark), n_rows // _MIN_ROWS_PER_TASK)
    return max(parallelism, n_rows // _MAX_ROWS_PER_TASK + 1)


def _num_partitions_aligned_to_cores(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count, rounded up to a multiple of the core count if it exceeds it.

    Running one more task than there are cores would nearly double the duration of every pass.
    """
    n_partitions = _num_partitions(spark, n_rows)
    parallelism = min(n_partitions, cores(spark))
    return math.ceil(n_partitions / parallelism) * parallelism


def _expand_and_repartition(
    df: DataFrame, n_partitions: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Replicate each row by its copy count, partitioned and sorted by ``keys`` or all columns.

    MLlib's sampling depends on partitioning and row order, so this makes a fit independent of the
    input's file layout and order. Highly duplicated rows are salted across partitions.
    """
    n_copies = F.col(_COPIES)
    chunk_size = F.lit(_COPIES_DEALT_TOGETHER).cast("long")
    chunks = df.withColumn(
        _DEALT, F.explode(F.sequence(F.lit(0), n_copies - 1, chunk_size))
    )
    salted_keys = [*(keys or df.columns), _DEALT]
    partitioned = chunks.repartition(n_partitions, *salted_keys).sortWithinPartitions(
        *salted_keys
    )
    copies_in_chunk = F.least(n_copies - F.col(_DEALT), chunk_size).cast("int")
    return partitioned.withColumn(
        _COPIES, F.explode(F.array_repeat(F.lit(1), copies_in_chunk))
    )
