"""Tests that every query with a reference SQL implementation returns the same result as that SQL."""

import pytest

from epitally.plans.catalog import QUERIES
from tests.support import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

SIZE_DEPENDENT_QUERIES = [
    "actual_predicted_grid",
    "category_index",
    "county_feature_vectors",
    "hotspot_hit_rate",
    "largest_errors",
    "model_head_to_head",
    "model_report_text",
    "prediction_export",
    "region_top_countries",
    "region_weekly_trend",
    "residual_histogram",
    "residual_summary",
]


@pytest.mark.parametrize(
    "tables", ["sample_dir", "awkward_dir", "uniform_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_table_code_path_matches_reference_sql(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
    )
