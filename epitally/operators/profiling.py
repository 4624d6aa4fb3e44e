"""Single-pass profiling and data quality checks to run before using or training on a table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.functions.numeric import clamp, finite_or_null, has_multiple_values
from epitally.functions.parsing import VALUE_CLASSES, value_class
from epitally.operators.cleaning import CleaningRule


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with data quality counts and statistics of finite values."""

    def build_profile(name: str) -> Column:
        finite = finite_or_null(name).cast("double")
        stddev = F.when(has_multiple_values(finite), F.stddev_samp(finite)).when(
            F.count(finite) > 1, 0.0
        )
        fields = alias_columns(
            column_name=F.lit(name),
            n_null=F.count("*") - F.count(name),
            n_not_finite=F.count(name) - F.count(finite),
            n_finite=F.count(finite),
            n_negative=F.count_if(finite < 0),
            n_zero=F.count_if(finite == 0),
            min_value=F.min(finite),
            max_value=F.max(finite),
            mean_value=F.avg(finite),
            std_value=stddev,
        )
        return F.struct(*fields)

    return _aggregates_to_rows(df, [build_profile(name) for name in columns])


def _aggregates_to_rows(df: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*agg_exprs).alias("results")).select(F.inline("results"))


def cleaning_audit(
    df: DataFrame, rules: Mapping[str, CleaningRule], by: str
) -> DataFrame:
    """Count incomplete, complete but negative, and retained rows per group and rule."""

    def audit_rule(name: str, rule: CleaningRule) -> Column:
        n_complete = F.count_if(rule.is_complete(df))
        n_kept = F.count_if(rule.is_complete(df) & rule.is_non_negative())
        fields = alias_columns(
            rule_set=F.lit(name),
            n_rows=F.count("*"),
            n_incomplete=F.count("*") - n_complete,
            n_negative=n_complete - n_kept,
            n_kept=n_kept,
        )
        return F.struct(*fields)

    audit_results = F.array(*(audit_rule(name, rule) for name, rule in rules.items()))
    return (
        df.groupBy(by)
        .agg(audit_results.alias("outcomes"))
        .select(by, F.inline("outcomes"))
    )


@dataclass(frozen=True)
class TrainingSetup:
    """A training job's cleaning rule, feature columns and label column."""

    job: str
    rule: CleaningRule
    features: Sequence[str]
    label: str


def label_correlations(df: DataFrame, setups: Sequence[TrainingSetup]) -> DataFrame:
    """Compute each feature's Pearson correlation with its job's label, and flag features equal to it."""

    def compare_to_label(
        setup: TrainingSetup, is_valid: Column, feature: str
    ) -> Column:
        x = F.when(is_valid, F.col(feature))
        y = F.when(is_valid, F.col(setup.label))
        # ``corr`` would divide by zero on a constant column, which raises an error in ANSI mode.
        pearson = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
        fields = alias_columns(
            job=F.lit(setup.job),
            feature=F.lit(feature),
            n_obs=F.count(y),
            correlation=F.when(
                has_multiple_values(x) & has_multiple_values(y),
                clamp(pearson, F.lit(-1.0), F.lit(1.0)),
            ),
            equals_label=F.count_if(x != y) == 0,
        )
        return F.struct(*fields)

    setups_by_flag = {f"_used_by_{setup.job}": setup for setup in setups}
    flagged_df = df.withColumns(
        {flag: setup.rule.accepts(df) for flag, setup in setups_by_flag.items()}
    )
    comparisons = [
        compare_to_label(setup, F.col(flag), feature)
        for flag, setup in setups_by_flag.items()
        for feature in setup.features
    ]
    return _aggregates_to_rows(flagged_df, comparisons)


def infer_field_types(lines: DataFrame, n_fields: int) -> DataFrame:
    """Infer the narrowest type that fits all values of each CSV field, with value counts per type."""
    values = lines.select(F.posexplode("fields").alias("position", "text"))
    type_counts = values.groupBy(
        "position", value_class(F.col("text")).alias("kind")
    ).count()
    all_fields = lines.sparkSession.range(n_fields, numPartitions=1).toDF("position")
    count_exprs = {
        f"n_{kind}": F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0))
        for kind in VALUE_CLASSES
    }
    inferred_type = (
        F.when(F.col("n_text") > 0, "string")
        .when(F.col("n_double") > 0, "double")
        .when(F.col("n_bigint") > 0, "bigint")
        .when(F.col("n_int") > 0, "int")
        .otherwise("string")
    )
    return (
        type_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy((F.col("position") + 1).cast("int").alias("field_no"))
        .agg(*alias_columns(**count_exprs))
        .withColumn("inferred_type", inferred_type)
    )
