"""Stored county reports and aggregates, updated incrementally from batches of new and revised reports.

Each batch writes only its own reports and the aggregates they affect. Those aggregates are
recomputed from the reports for the affected dates, so a revision replaces the earlier values without
accumulating subtraction error. Reports are written last and applying a batch is idempotent, so an
interrupted batch can simply be replayed.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.execution import cached
from epitally.functions.columns import alias_columns
from epitally.operators.cleaning import STATE_MODEL_RULE, TIMELINE_RULE
from epitally.operators.ranking import get_latest_per_key
from epitally.operators.timeline import COUNTY_DAY, REVISION_ORDER, deduplicate_reports
from epitally.sources.stored_table import StoredTable
from epitally.storage import join_path

_REPORT_COLUMNS = (*COUNTY_DAY, *REVISION_ORDER, "state", "confirmed", "deaths")
_MEASURES = ("confirmed", "deaths", "lat", "lon")
# Files are sorted by key. Putting the date first enables data skipping on date filters.
_DAY_AND_COUNTY = ("report_date", "county_uid")
_STATE_AND_DAY = ("state", "report_date")
# A batch with more distinct dates than this uses a full scan instead of an IN filter.
_MAX_DATES_IN_FILTER = 1_000


class CurrentReports:
    """Store of the latest report for each county and date."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = self.reports = StoredTable(spark, join_path(root, "table"))

    def apply(self, reports: DataFrame, batch_id: str | None = None) -> None:
        latest_reports = deduplicate_reports(reports.select(*_REPORT_COLUMNS, "county"))
        self.table.upsert(latest_reports, _DAY_AND_COUNTY, REVISION_ORDER, batch_id)


class StateSummary(ABC):
    """Base store for reports deduplicated by ``keys`` and a ``table`` of state-level aggregates."""

    def __init__(
        self, spark: SparkSession, root: str, keys: Sequence[str] = _DAY_AND_COUNTY
    ):
        self.reports = StoredTable(spark, join_path(root, "reports"))
        self.table = StoredTable(spark, join_path(root, "table"))
        self._keys = keys
        self._order = [name for name in REVISION_ORDER if name not in keys]

    @abstractmethod
    def usable(self, reports: DataFrame) -> DataFrame:
        """Select the valid rows and required columns for this summary."""

    @abstractmethod
    def _store(self, daily_sums: DataFrame) -> None:
        """Update the table from the recomputed ``n_rows`` and sums per affected state and date."""

    def apply(self, reports: DataFrame, batch_id: str | None = None) -> None:
        with cached(
            get_latest_per_key(self.usable(reports), self._keys, self._order)
        ) as incoming:
            self._store(self._touched_sums(incoming))
            self.reports.upsert(incoming, self._keys, self._order, batch_id)

    def _touched_sums(self, incoming: DataFrame) -> DataFrame:
        """Recompute the sums for each state and date that gains or loses a report in this batch."""
        combined = incoming.withColumn("is_new", F.lit(True))
        if self.reports.exists():
            existing = self.reports.read().where(_report_date_filter(incoming))
            combined = combined.unionByName(existing.withColumn("is_new", F.lit(False)))
        measures = [name for name in _MEASURES if name in incoming.columns]
        version = F.struct(*self._order, "is_new", "state", *measures)
        versions_by_key = combined.groupBy(*self._keys).agg(
            *alias_columns(
                versions=F.array(F.max(version), F.min(version)),
                is_touched=F.max("is_new"),
            )
        )
        ranked_versions = F.posexplode("versions").alias("rank", "report")
        exploded = versions_by_key.select("report_date", "is_touched", ranked_versions)
        is_latest = F.col("rank") == 0
        sum_exprs = {
            name: F.sum(F.when(is_latest, F.col("report")[name])) for name in measures
        }
        return (
            exploded.groupBy(F.col("report.state").alias("state"), "report_date")
            .agg(
                *alias_columns(
                    is_touched=F.max("is_touched"),
                    n_rows=F.count_if(is_latest),
                    **sum_exprs,
                )
            )
            .where("is_touched")
            .drop("is_touched")
        )


def _report_date_filter(reports: DataFrame) -> Column:
    epoch_days = (
        reports.select(F.unix_date("report_date"))
        .distinct()
        .take(_MAX_DATES_IN_FILTER + 1)
    )
    if len(epoch_days) > _MAX_DATES_IN_FILTER:
        return F.lit(True)
    predicate = F.col("report_date").isin(
        [F.date_from_unix_date(F.lit(day)) for (day,) in epoch_days]
    )
    return predicate | F.isnull("report_date") if (None,) in epoch_days else predicate


class StateDailyTotals(StateSummary):
    """Daily totals per state, computed from the latest revision of each report."""

    def usable(self, reports: DataFrame) -> DataFrame:
        return TIMELINE_RULE.apply(reports).select(*_REPORT_COLUMNS)

    def _store(self, daily_sums: DataFrame) -> None:
        total_columns = alias_columns(
            n_counties="n_rows", total_confirmed="confirmed", total_deaths="deaths"
        )
        daily_totals = daily_sums.select(*_STATE_AND_DAY, *total_columns)
        self.table.upsert(
            daily_totals, _STATE_AND_DAY, deleting=F.col("n_counties") == 0
        )


class StateFeatures(StateSummary):
    """The state model's six features. Superseded reports are excluded unless ``keep_revised`` is set."""

    def __init__(self, spark: SparkSession, root: str, keep_revised: bool = False):
        keys = ("report_date", "report_id") if keep_revised else _DAY_AND_COUNTY
        super().__init__(spark, root, keys)
        self._rule = (
            STATE_MODEL_RULE
            if keep_revised
            else STATE_MODEL_RULE.requiring(*COUNTY_DAY)
        )
        self._daily_sums = StoredTable(spark, join_path(root, "daily_sums"))

    def usable(self, reports: DataFrame) -> DataFrame:
        return self._rule.apply(reports).select(*_REPORT_COLUMNS, "lat", "lon")

    def _store(self, daily_sums: DataFrame) -> None:
        is_empty = F.col("n_rows") == 0
        feature_exprs = alias_columns(
            n_rows=F.sum("n_rows"),
            total_confirmed=F.sum("confirmed"),
            total_deaths=F.sum("deaths"),
            **{
                f"avg_{name}": F.try_divide(F.sum(name), F.sum("n_rows"))
                for name in _MEASURES
            },
        )
        affected_states = (
            self._daily_sums.upsert(daily_sums, _STATE_AND_DAY)
            .select("state")
            .distinct()
        )
        state_features = (
            self._daily_sums.read(within=affected_states)
            .groupBy("state")
            .agg(*feature_exprs)
        )
        self.table.upsert(state_features, ["state"], deleting=is_empty)
