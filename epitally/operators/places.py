"""Aggregations of county reports by state and by area (a state and county name pair)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epitally.execution import coalesce_for_sketches
from epitally.functions.columns import alias_columns
from epitally.functions.numeric import steady_mean
from epitally.operators.cleaning import HOTSPOT_RULE, STATE_MODEL_RULE
from epitally.operators.ranking import top_k_per_group
from epitally.operators.scopes import group_with_world_total

AREA = ("state", "county")
STATE_FEATURES = (
    "avg_lat",
    "avg_lon",
    "avg_confirmed",
    "total_confirmed",
    "avg_deaths",
    "total_deaths",
)

# Sketches are exact up to 2**14 distinct values, with about 0.8% relative error beyond that.
_SKETCH_BITS = 14


def state_features(reports: DataFrame, by: str = "state") -> DataFrame:
    """Compute :data:`STATE_FEATURES` over each state's reports. Null states form their own group."""
    confirmed = F.col("confirmed").cast("double")
    deaths = F.col("deaths").cast("double")
    features = alias_columns(
        avg_confirmed=F.avg(confirmed),
        total_confirmed=F.sum(confirmed),
        avg_deaths=F.avg(deaths),
        total_deaths=F.sum(deaths),
        avg_lat=steady_mean("lat"),
        avg_lon=steady_mean("lon"),
    )
    return STATE_MODEL_RULE.apply(reports).groupBy(by).agg(*features)


def top_counties_by_state(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` counties by mean reported case count."""
    agg_exprs = alias_columns(n_rows=F.count("*"), avg_confirmed=F.avg("confirmed"))
    areas = HOTSPOT_RULE.apply(reports).groupBy(*AREA).agg(*agg_exprs)
    ranked_df = top_k_per_group(
        areas, ["state"], [F.desc("avg_confirmed"), "county"], k
    )
    return ranked_df.select("state", "place", "county", "n_rows", "avg_confirmed")


def approx_count_locations(reports: DataFrame, by: str = "country") -> DataFrame:
    """Estimate distinct counts of states, county names and areas, per country and worldwide.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect estimates.
    """
    distinct_cols: dict[str, Sequence[str]] = {
        "n_states": ["state"],
        "n_county_names": ["county"],
        "n_areas": AREA,
    }
    sketches = {
        name: F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS)
        for name, columns in distinct_cols.items()
    }
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS))
        for name in distinct_cols
    }
    valid_df = reports.where(F.col("state").isNotNull() & F.col("county").isNotNull())
    countries = (
        coalesce_for_sketches(valid_df)
        .groupBy(by)
        .agg(*alias_columns(n_rows=F.count("*"), **sketches))
    )
    n_rows = F.coalesce(F.sum("n_rows"), F.lit(0))
    return group_with_world_total(countries, by, "country").agg(
        *alias_columns(n_rows=n_rows, **estimates)
    )
