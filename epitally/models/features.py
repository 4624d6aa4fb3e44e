"""Feature transformers that are fitted on training data only and can be applied to any data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import materialize, create_small_dataframe
from epitally.functions.numeric import has_multiple_values
from epitally.models.tally import FREQUENCY_COL, compute_value_counts
from epitally.operators.lookup import HOT_KEY_SHARE, Lookup
from epitally.operators.ranking import with_row_number
from epitally.storage import join_path, read_json, write_json


class LabelLeakError(ValueError):
    """Raised when the label is also a feature, which would invalidate evaluation metrics."""


def check_label_leakage(
    features: Sequence[str], label: str, allow_leakage: bool = False
) -> None:
    if label.lower() in map(str.lower, features) and not allow_leakage:
        raise LabelLeakError(
            f"The label {label!r} is also a feature, and leakage is not allowed"
        )


def with_label(df: DataFrame, column: str) -> DataFrame:
    """Copy the target column into ``label``, cast to double."""
    return df.withColumn("label", F.col(column).cast("double"))


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    on_invalid: str = "error",
    output: str = "features",
) -> DataFrame:
    """Assemble numeric columns into a feature vector.

    ``on_invalid`` controls null and NaN handling: ``error`` raises and ``skip`` drops the row.
    """
    assembler = VectorAssembler(
        inputCols=list(columns), outputCol=output, handleInvalid=on_invalid
    )
    return assembler.transform(df)


def indexed(column: str) -> str:
    return f"{column}_index"


def scaled(column: str) -> str:
    return f"z_{column}"


def rank_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's categories from 0 by descending frequency, breaking ties by name."""
    categories = df.unpivot([], list(columns), "column_name", "name").dropna(
        subset="name"
    )
    counts = materialize(
        categories.groupBy("column_name", "name").agg(F.count("*").alias("n_rows"))
    )
    ranked = with_row_number(
        counts, [F.desc("n_rows"), "name"], "name_index", by=["column_name"]
    )
    return ranked.withColumn("name_index", F.col("name_index") - 1)


class CategoryIndex:
    """Adds ``<column>_index``, the frequency rank of each category.

    Null and unseen categories get the index after the last rank. The indices match MLlib's
    ``StringIndexer``, but that holds all categories in one process. Cardinality grows with the
    data, so this class keeps the mapping in a DataFrame.
    """

    def __init__(self, ranks: DataFrame, sizes: Mapping[str, int]):
        self.ranks = ranks
        self.sizes = dict(sizes)
        self._lookups = {column: self._lookup(column) for column in sizes}

    def _lookup(self, column: str) -> Lookup:
        column_ranks = self.ranks.where(F.col("column_name") == column).select(
            "name", "name_index"
        )
        return Lookup(
            column_ranks.toDF(column, indexed(column)), [column], prefer_hashing=True
        )

    def _likely_hot(self, column: str) -> DataFrame:
        """Return null plus every category that could be a hot key in the training data."""
        ranks = self._lookups[column].table
        top_keys = ranks.where(F.col(indexed(column)) < 1 / HOT_KEY_SHARE - 1).select(
            column
        )
        return top_keys.union(
            create_small_dataframe(ranks.sparkSession, [(None,)], "name string")
        )

    def transform(self, df: DataFrame, is_train: bool = False) -> DataFrame:
        """Add the index columns. For training data, hot keys come from the ranks to save a scan."""
        result = df
        for column, lookup in self._lookups.items():
            rank = F.coalesce(indexed(column), F.lit(self.sizes[column]))
            keys = self._likely_hot(column) if is_train or df.isStreaming else df
            result = lookup.join(result, "left", keys_from=keys).withColumn(
                indexed(column), rank
            )
        return result

    @cached_property
    def named_rows(self) -> dict[str, int]:
        """The number of non-null training rows for each column."""
        totals = dict(self.ranks.groupBy("column_name").agg(F.sum("n_rows")).collect())
        return {column: totals.get(column, 0) for column in self.sizes}

    def tally(self, train: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
        """Return value counts for the category indices and ``numeric_cols``.

        ``train`` must be the data this index was fitted on. No join is needed, because the
        categories were already counted during ranking.
        """
        numeric_counts, n_rows = compute_value_counts(train, numeric_cols)
        nulls = [
            (name, size, n_rows - self.named_rows[name])
            for name, size in self.sizes.items()
        ]
        schema = "column_name string, name_index bigint, n_rows bigint"
        null_counts = create_small_dataframe(train.sparkSession, nulls, schema).where(
            F.col("n_rows") > 0
        )
        index_cols = [
            F.when(F.col("column_name") == column, F.col("name_index")).alias(
                indexed(column)
            )
            for column in self.sizes
        ]
        ranks = self.ranks.select(*null_counts.columns).union(null_counts)
        category_counts = ranks.select(
            *index_cols, F.col("n_rows").alias(FREQUENCY_COL)
        )
        return numeric_counts.unionByName(category_counts, allowMissingColumns=True)

    def save(self, spark: SparkSession, path: str) -> None:
        self.ranks.write.parquet(join_path(path, "ranks"))
        write_json(spark, join_path(path, "sizes.json"), self.sizes)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        ranks = spark.read.parquet(join_path(path, "ranks"))
        return cls(ranks, read_json(spark, join_path(path, "sizes.json")))


def index_categories(train: DataFrame, columns: Sequence[str]) -> CategoryIndex:
    """Fit a :class:`CategoryIndex` on the categories in the training data."""
    ranks = materialize(rank_names(train, columns))
    sizes = ranks.agg(
        *(F.count_if(F.col("column_name") == name) for name in columns)
    ).first()
    return CategoryIndex(ranks, dict(zip(columns, sizes)))


@dataclass(frozen=True)
class Scaler:
    """Adds ``z_<column>``, the z-score based on the training mean and sample standard deviation.

    A column that was constant in training has no stored standard deviation and is scaled to 0.
    """

    means: Mapping[str, float | None]
    deviations: Mapping[str, float | None]

    def _z_score(self, column: str) -> Column:
        if not self.deviations[column]:
            return F.lit(0.0)
        return (F.col(column) - self.means[column]) / self.deviations[column]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {scaled(column): self._z_score(column) for column in self.means}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, join_path(path, "scaler.json"), asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        return cls(**read_json(spark, join_path(path, "scaler.json")))


def standardize(
    train: DataFrame, columns: Sequence[str], times: str | None = None
) -> Scaler:
    """Fit a :class:`Scaler` on the training data in a single pass.

    ``times`` optionally names a frequency weight column, as in a value counts table. A weighted
    fit takes two passes.
    """
    if times is None:
        moments = [(F.avg(name), F.stddev_samp(name)) for name in columns]
    else:
        moments = _weighted_moments(train, columns, F.col(times))
    agg_exprs = [
        F.array(mean, F.when(has_multiple_values(name), stddev))
        for name, (mean, stddev) in zip(columns, moments)
    ]
    means, stddevs = zip(*train.agg(*agg_exprs).first())
    return Scaler(dict(zip(columns, means)), dict(zip(columns, stddevs)))


def _weighted_moments(
    df: DataFrame, columns: Sequence[str], times: Column
) -> list[tuple[Column, Column]]:
    """Return each column's weighted mean and sample standard deviation.

    The mean is computed eagerly and returned as a literal. The standard deviation is an aggregate
    expression based on that mean.
    """
    values = [F.col(name).cast("double") for name in columns]
    counts = [F.sum(F.when(value.isNotNull(), times)) for value in values]
    mean_row = df.agg(
        *(F.sum(value * times) / n for value, n in zip(values, counts))
    ).first()
    means = [F.lit(mean).cast("double") for mean in mean_row]
    return [
        (mean, F.sqrt(F.try_divide(F.sum(F.pow(value - mean, 2) * times), n - 1)))
        for value, n, mean in zip(values, counts, means)
    ]
