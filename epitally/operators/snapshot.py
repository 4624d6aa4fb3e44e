"""Rates, regional totals and rankings for a snapshot of cumulative totals per country."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitally.execution import materialize
from epitally.functions import rates
from epitally.functions.columns import alias_columns
from epitally.functions.numeric import (
    finite_or_null,
    is_finite,
    round_half_up,
    rounded_mean,
)
from epitally.operators.ranking import (
    max_with_name,
    with_row_number,
    filter_top_k_candidates,
    top_k,
    top_k_per_group,
)
from epitally.operators.scopes import WORLD, group_with_world_total

METRICS = (
    "confirmed",
    "deaths",
    "recovered",
    "week_change",
    "fatality_rate",
    "recovery_rate",
)

# Input columns required by report_facts.
REPORT_COLUMNS = (
    "country",
    "who_region",
    "confirmed",
    "deaths",
    "recovered",
    "week_change",
    "week_pct_increase",
)

_COUNTED_FACTS = (
    "most_confirmed",
    "most_deaths",
    "largest_week_change",
    "total_week_change",
    "top_region",
)

# Published values are rounded to two decimals, so they can differ from exact values by this much.
ROUNDING_TOLERANCE = 0.0051


def with_rates(snapshot: DataFrame) -> DataFrame:
    """Add fatality and recovery rates computed from the counts, as published rates can be stale."""
    return snapshot.withColumns(
        {"fatality_rate": rates.fatality_rate(), "recovery_rate": rates.recovery_rate()}
    )


def region_summary(snapshot: DataFrame, group_col: str = "who_region") -> DataFrame:
    """Return each region's totals and the unweighted mean fatality rate of its countries."""
    return snapshot.groupBy(group_col).agg(
        *alias_columns(
            n_rows=F.count("*"),
            total_confirmed=F.sum("confirmed"),
            total_deaths=F.sum("deaths"),
            total_recovered=F.sum("recovered"),
            total_week_change=F.sum("week_change"),
            avg_fatality_rate=rounded_mean(rates.fatality_rate()),
        )
    )


def _unpivot_metrics(
    df: DataFrame, id_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    value_cols = [F.col(metric).cast("double").alias(metric) for metric in metrics]
    return df.unpivot(list(id_cols), value_cols, "metric", "value").where(
        is_finite("value")
    )


def find_metric_leaders(
    df: DataFrame, key: str = "country", metrics: Sequence[str] = METRICS
) -> DataFrame:
    """Return each metric's maximum, the smallest ``key`` with it, and the number of tied keys."""
    max_exprs = [F.max(finite_or_null(metric)).cast("double") for metric in metrics]
    max_by_metric = df.agg(
        F.map_from_arrays(F.lit(list(metrics)), F.array(*max_exprs))
    ).scalar()
    leaders = _unpivot_metrics(df, [key], metrics).where(
        F.col("value") == max_by_metric[F.col("metric")]
    )
    return leaders.groupBy("metric").agg(
        F.min(key).alias(key),
        *alias_columns(value=F.max("value"), n_tied=F.count_distinct(key)),
    )


def top_per_region(
    df: DataFrame,
    group_col: str = "who_region",
    key: str = "country",
    metrics: Sequence[str] = METRICS,
    k: int = 3,
) -> DataFrame:
    """Return the top ``k`` countries per region and metric, using the maximum for duplicates."""
    partition_cols = [group_col, "metric"]
    candidates = filter_top_k_candidates(
        _unpivot_metrics(df, [group_col, key], metrics),
        partition_cols,
        [key],
        "value",
        k,
    )
    max_per_key = candidates.groupBy(*partition_cols, key).agg(
        F.max("value").alias("value")
    )
    ranked = top_k_per_group(max_per_key, partition_cols, [F.desc("value"), key], k)
    return ranked.select(group_col, "metric", "place", key, "value")


def _growth_sort_order(group_col: str) -> list[Column]:
    return [F.desc_nulls_last("total_week_change"), F.asc_nulls_last(group_col)]


def top_regions(
    snapshot: DataFrame,
    group_col: str = "who_region",
    change_col: str = "week_change",
    k: int = 3,
) -> DataFrame:
    """Return the ``k`` regions with the most new cases."""
    totals = snapshot.groupBy(group_col).agg(
        F.sum(change_col).alias("total_week_change")
    )
    return top_k(
        totals.dropna(subset="total_week_change"), _growth_sort_order(group_col), k
    )


def weekly_trend(snapshot: DataFrame, group_col: str = "who_region") -> DataFrame:
    """Rank all regions by last week's new cases, with mean growth and share of the world total."""
    regions = materialize(
        snapshot.groupBy(group_col).agg(
            *alias_columns(
                total_week_change=F.sum("week_change"),
                mean_week_pct_increase=F.avg(finite_or_null("week_pct_increase")),
            )
        )
    )
    world_total = regions.agg(
        rates.total_change("total_week_change").cast("double")
    ).scalar()
    return with_row_number(regions, _growth_sort_order(group_col), "place").select(
        *regions.columns,
        F.try_divide("total_week_change", world_total).alias("share_of_world"),
        F.col("place").cast("int"),
    )


def rate_comparison(snapshot: DataFrame, group_col: str = "who_region") -> DataFrame:
    """Compare three easily confused metrics: mean count in hundreds, mean rate and pooled rate."""
    rates_df = with_rates(
        snapshot.select(group_col, "confirmed", "deaths", "recovered")
    )
    return group_with_world_total(rates_df, group_col, "region").agg(
        *alias_columns(
            deaths_in_hundreds=F.avg("deaths") / 100,
            recovered_in_hundreds=F.avg("recovered") / 100,
            mean_fatality_rate=F.avg("fatality_rate"),
            mean_recovery_rate=F.avg("recovery_rate"),
            pooled_fatality_rate=rates.pooled_rate("deaths"),
            pooled_recovery_rate=rates.pooled_rate("recovered"),
        )
    )


def find_inconsistent_metrics(
    snapshot: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return one row per published value that is inconsistent with the counts in the same row."""
    confirmed = F.col("confirmed").cast("decimal(20,0)")
    expected_values = {
        "active": confirmed - F.col("deaths") - F.col("recovered"),
        "week_change": confirmed - F.col("confirmed_last_week"),
        "deaths_per_100_cases": rates.percent("deaths", "confirmed"),
        "recovered_per_100_cases": rates.percent("recovered", "confirmed"),
        "deaths_per_100_recovered": rates.percent("deaths", "recovered"),
        "week_pct_increase": rates.percent("week_change", "confirmed_last_week"),
    }
    checks = [
        F.struct(
            *alias_columns(
                column_name=F.lit(name),
                stated=F.col(name).cast("double"),
                expected=expected.cast("double"),
            )
        )
        for name, expected in expected_values.items()
    ]
    # A null on either side skips the check; NaN compares greater than any tolerance.
    abs_diff = F.abs(F.col("stated") - F.col("expected"))
    return snapshot.select("country", F.inline(F.array(*checks))).where(
        abs_diff > tolerance
    )


def report_facts(snapshot: DataFrame, n_regions: int = 3) -> DataFrame:
    """Compute the snapshot report's facts as ``fact``, ``place``, ``name`` and ``value``.

    ``printed`` is the formatted value: counts in full, all others rounded half up to two decimals.
    The input is scanned once into partial aggregates per region, which are then merged into
    world-level results. Facts with no valid value are omitted.
    """
    leader_aggs = {
        "most_confirmed": max_with_name("country", "confirmed"),
        "most_deaths": max_with_name("country", "deaths"),
        "largest_week_change": max_with_name("country", "week_change"),
        "highest_fatality_rate": max_with_name("country", rates.fatality_rate()),
        "highest_recovery_rate": max_with_name("country", rates.recovery_rate()),
    }
    mean_specs = {
        "mean_week_pct_increase": (finite_or_null("week_pct_increase"), round_half_up),
        "mean_deaths_in_hundreds": (F.col("deaths"), rates.in_hundreds),
        "mean_recovered_in_hundreds": (F.col("recovered"), rates.in_hundreds),
        "mean_fatality_rate": (rates.fatality_rate(), round_half_up),
        "mean_recovery_rate": (rates.recovery_rate(), round_half_up),
    }
    partial_aggs = {
        name: F.struct(
            *alias_columns(total=F.sum(value.cast("double")), count=F.count(value))
        )
        for name, (value, _) in mean_specs.items()
    }
    regions = snapshot.groupBy("who_region").agg(
        *alias_columns(
            total_week_change=rates.total_change(), **leader_aggs, **partial_aggs
        )
    )
    final_aggs = {"total_week_change": F.sum("total_week_change")} | {
        name: finalize(F.try_divide(F.sum(f"{name}.total"), F.sum(f"{name}.count")))
        for name, (_, finalize) in mean_specs.items()
    }
    groups = group_with_world_total(regions, "who_region", "region").agg(
        *alias_columns(**{name: F.min(name) for name in leader_aggs}, **final_aggs)
    )
    groups = groups.withColumn("is_world", F.col("scope") == WORLD)
    world_first_order = [F.desc("is_world"), *_growth_sort_order("who_region")]
    top_groups = top_k(groups, world_first_order, 1 + n_regions, "position")

    def build_fact(label: str, rank: Column, name: Column, value: Column) -> Column:
        is_count = label in _COUNTED_FACTS
        formatted = (
            value.cast("string")
            if is_count
            else F.format_string("%.2f", F.round(value, 2))
        )
        value_cols = alias_columns(value=value.cast("double"), printed=formatted)
        return F.struct(
            *alias_columns(fact=F.lit(label), place=rank, name=name), *value_cols
        )

    top_rank = F.lit(1)
    null_name = F.lit(None).cast("string")
    world_facts = [
        build_fact(key, top_rank, F.col(key)["name"], F.col(key)["value"])
        for key in leader_aggs
    ]
    world_facts += [
        build_fact(key, top_rank, null_name, F.col(key)) for key in final_aggs
    ]
    region_fact = build_fact(
        "top_region",
        F.col("position") - 1,
        F.col("who_region"),
        F.col("total_week_change"),
    )
    facts = F.when(F.col("is_world"), F.array(*world_facts)).otherwise(
        F.array(region_fact)
    )
    return top_groups.select(F.inline(facts)).dropna(subset="value")
