"""County time series built from a feed with duplicate, revised and late-arriving reports.

Reports are deduplicated to one per county and day by an aggregation before any window function
runs. A window partition therefore has at most one row per day, however often the county reported.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from epitally.functions.columns import alias_columns
from epitally.functions.dates import utc_date, week_start
from epitally.functions.rates import fatality_rate, percent
from epitally.operators.cleaning import TIMELINE_RULE, drop_incomplete
from epitally.operators.ranking import get_latest_per_key, top_k_per_group

COUNTY_DAY = ("county_uid", "report_date")
# For a given county and day, the report that sorts last by these columns is the latest revision.
REVISION_ORDER = ("received_at", "report_id")
RECENCY_ORDER = ("report_date", *REVISION_ORDER)
_DAYS_PER_WEEK = 7


def _county_date_window() -> WindowSpec:
    return Window.partitionBy("county_uid").orderBy(F.unix_date("report_date"))


def select_timeline_reports(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply the timeline cleaning rule and select the key, revision and requested columns."""
    return TIMELINE_RULE.apply(reports).select(*COUNTY_DAY, *REVISION_ORDER, *columns)


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Keep the latest report per county and day, dropping duplicates and superseded revisions."""
    return get_latest_per_key(
        drop_incomplete(reports, COUNTY_DAY), COUNTY_DAY, REVISION_ORDER
    )


def get_latest_county_reports(reports: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest valid report for each county, with the requested columns."""
    return get_latest_per_key(
        select_timeline_reports(reports, columns), ["county_uid"], RECENCY_ORDER
    )


def daily_changes(reports: DataFrame) -> DataFrame:
    """Compute new cases and deaths since a county's previous report, and the 7-day case change."""
    county_window = _county_date_window()
    confirmed = F.col("confirmed")
    return deduplicate_reports(
        select_timeline_reports(reports, ["confirmed", "deaths"])
    ).select(
        *COUNTY_DAY,
        "confirmed",
        *alias_columns(
            new_cases=confirmed - F.lag(confirmed).over(county_window),
            new_deaths=F.col("deaths") - F.lag("deaths").over(county_window),
            gap_days=F.datediff(
                "report_date", F.lag("report_date").over(county_window)
            ),
            week_change=confirmed
            - F.last(confirmed).over(
                county_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
            ),
        ),
    )


def county_snapshot(reports: DataFrame) -> DataFrame:
    """Return each county's latest totals, compared with its last report at least a week earlier."""
    county_window = _county_date_window()
    baseline_window = county_window.rangeBetween(
        Window.unboundedPreceding, -_DAYS_PER_WEEK
    )
    report_cols = ["state", "county", "confirmed", "deaths"]
    daily_reports = deduplicate_reports(
        select_timeline_reports(reports, report_cols)
    ).withColumns(
        {
            "confirmed_last_week": F.last("confirmed").over(baseline_window),
            "is_last": F.lead("report_date").over(county_window).isNull(),
        }
    )
    week_change = F.col("confirmed") - F.col("confirmed_last_week")
    return daily_reports.where("is_last").select(
        *COUNTY_DAY,
        *report_cols,
        "confirmed_last_week",
        *alias_columns(
            week_change=week_change,
            week_pct_increase=percent(week_change, "confirmed_last_week"),
            fatality_rate=fatality_rate(),
        ),
    )


def state_summary(reports: DataFrame) -> DataFrame:
    """Return each state's totals and top county by cases, using the latest report per county."""
    top_county = F.min_by("county_uid", F.struct(-F.col("confirmed"), "county_uid"))
    latest_reports = get_latest_county_reports(
        reports, ["state", "confirmed", "deaths"]
    )
    return latest_reports.groupBy("state").agg(
        *alias_columns(
            n_counties=F.count("*"),
            total_confirmed=F.sum("confirmed"),
            total_deaths=F.sum("deaths"),
            avg_fatality_rate=F.avg(fatality_rate()),
            top_county_uid=top_county,
            top_confirmed=F.max("confirmed"),
        )
    )


def fastest_rising_states(reports: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` states per week by the summed change in end-of-week county totals."""
    reports_with_week = select_timeline_reports(
        reports, ["state", "confirmed"]
    ).withColumn("week_start", week_start())
    latest_per_week = get_latest_per_key(
        reports_with_week, ["county_uid", "week_start"], RECENCY_ORDER
    )
    change = F.col("confirmed") - F.lag("confirmed").over(_county_date_window())
    state_changes = (
        latest_per_week.withColumn("change", change)
        .dropna(subset="change")
        .groupBy("week_start", "state")
        .agg(*alias_columns(week_change=F.sum("change"), n_counties=F.count("*")))
    )
    sort_order = [F.desc("week_change"), F.asc_nulls_last("state")]
    ranked = top_k_per_group(state_changes, ["week_start"], sort_order, k)
    return ranked.select("week_start", "place", "state", "week_change", "n_counties")


def reconcile_countries(reports: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compare the sum of each country's latest county reports with its snapshot total."""
    county_totals = (
        get_latest_county_reports(reports, ["country", "confirmed"])
        .dropna(subset="country")
        .groupBy("country")
        .agg(
            *alias_columns(n_counties=F.count("*"), county_confirmed=F.sum("confirmed"))
        )
    )
    snapshot_totals = snapshot.groupBy("country").agg(
        F.max("confirmed").alias("snapshot_confirmed")
    )
    difference = F.col("county_confirmed") - F.col("snapshot_confirmed")
    return county_totals.join(snapshot_totals, "country", "left").withColumn(
        "difference", difference
    )


def feed_audit(reports: DataFrame) -> DataFrame:
    """Audit the report feed per state.

    Returns the maximum delay and counts of rows, distinct reports, superseded reports and decreases
    in cumulative cases.
    """
    has_county_and_date = (
        F.col("county_uid").isNotNull() & F.col("report_date").isNotNull()
    )
    delay = F.when(
        has_county_and_date, F.datediff(utc_date("received_at"), "report_date")
    )
    delivery_stats = (
        reports.groupBy("report_id", "state", delay.alias("delay"))
        .count()
        .groupBy("state")
        .agg(
            *alias_columns(
                n_rows=F.sum("count"),
                n_reports=F.count("*"),
                n_dated=F.count("delay"),
                max_delay_days=F.max("delay"),
            )
        )
    )
    is_decrease = F.col("confirmed") < F.lag("confirmed").over(_county_date_window())
    deduplicated_stats = (
        deduplicate_reports(
            reports.select(*COUNTY_DAY, *REVISION_ORDER, "state", "confirmed")
        )
        .withColumn("falls", is_decrease)
        .groupBy(F.col("state").alias("standing_state"))
        .agg(*alias_columns(n_current=F.count("*"), n_falls=F.count_if("falls")))
    )
    joined = delivery_stats.join(
        deduplicated_stats, F.col("state").eqNullSafe(F.col("standing_state")), "left"
    )
    return joined.fillna(0, ["n_current", "n_falls"]).select(
        "state",
        "n_rows",
        "n_reports",
        (F.col("n_dated") - F.col("n_current")).alias("n_superseded"),
        "n_falls",
        "max_delay_days",
    )
