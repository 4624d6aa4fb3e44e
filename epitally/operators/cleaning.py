"""Type casting and per-analysis validation rules for county reports."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

from epitally.functions.numeric import is_finite
from epitally.functions.parsing import to_bigint


def _all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def _floating_point_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    dtypes = dict(df.dtypes)
    return [name for name in columns if dtypes[name] in ("float", "double")]


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the given types. Invalid values become null, and integer casts truncate."""

    def cast(name: str, dtype: str) -> Column:
        is_string = isinstance(df.schema[name].dataType, StringType)
        if is_string and isinstance(DataType.fromDDL(dtype), IntegralType):
            return to_bigint(F.col(name)).try_cast(dtype)
        return F.col(name).try_cast(dtype)

    return df.withColumns({name: cast(name, dtype) for name, dtype in types.items()})


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns. Missing values are never imputed."""
    return df.where(CleaningRule(tuple(columns)).is_complete(df))


def keep_non_negative(df: DataFrame, column: str = "confirmed") -> DataFrame:
    """Drop rows where ``column`` is null, NaN or negative. A negative total is a reporting error."""
    return drop_incomplete(df, [column]).where(F.col(column) >= 0)


def keep_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null, NaN or infinity in any of the columns."""
    return df.where(_all_of(is_finite(name) for name in columns))


@dataclass(frozen=True)
class CleaningRule:
    """The columns an analysis requires, and the subset that must be non-negative."""

    required: tuple[str, ...]
    non_negative: tuple[str, ...] = ()

    def is_complete(self, df: DataFrame) -> Column:
        """Check that no required value is null or NaN. Unlike ``dropna``, allows predicate pushdown."""
        not_null = [F.col(name).isNotNull() for name in self.required]
        return _all_of(
            not_null
            + [~F.isnan(name) for name in _floating_point_columns(df, self.required)]
        )

    def is_non_negative(self) -> Column:
        return _all_of(F.col(name) >= 0 for name in self.non_negative)

    def accepts(self, df: DataFrame) -> Column:
        """Check that a row is complete, non-negative and finite. Infinities break model fitting."""
        finite_checks = [
            is_finite(name) for name in _floating_point_columns(df, self.required)
        ]
        return _all_of([self.is_complete(df), self.is_non_negative(), *finite_checks])

    def apply(self, df: DataFrame) -> DataFrame:
        return df.where(self.accepts(df))

    def requiring(self, *columns: str) -> "CleaningRule":
        return CleaningRule(
            tuple(dict.fromkeys(self.required + columns)), self.non_negative
        )


# The model comparison requires location names and valid counts, but not coordinates.
COMPARISON_RULE = CleaningRule(
    ("county", "state", "country", "confirmed", "deaths"), non_negative=("confirmed",)
)
# The state and hotspot models require coordinates and allow negative counts.
STATE_MODEL_RULE = CleaningRule(("confirmed", "deaths", "lat", "lon"))
HOTSPOT_RULE = STATE_MODEL_RULE.requiring("state", "county")
# The linear models require coordinates and valid counts, but not location names.
LINEAR_RULE = CleaningRule(STATE_MODEL_RULE.required, non_negative=("confirmed",))
# County time series require valid counts with a county ID and a report date.
TIMELINE_RULE = CleaningRule(
    ("county_uid", "report_date", "confirmed"), non_negative=("confirmed",)
)


def clean_county_reports(reports: DataFrame) -> DataFrame:
    """Filter reports for publishing. Empty names count as missing, as CSV cannot tell them from null."""
    has_names = _all_of(F.col(name) != "" for name in ("county", "state", "country"))
    return COMPARISON_RULE.apply(reports).where(has_names)
