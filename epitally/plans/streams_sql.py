"""DuckDB batch reference queries for the final tables of :mod:`epitally.plans.streams`."""

from epitally.plans.counties_sql import STATE_FEATURE_AGGREGATES
from epitally.plans.countries_sql import REGION_TOTALS
from epitally.plans.evaluation_sql import AREA_PREDICTIONS
from epitally.plans.files_sql import COUNTY_CSV_LOAD
from epitally.plans.regression_sql import SCORED_COLUMNS, ridge_models
from epitally.plans.shared_sql import (
    COUNTY_DAYS,
    FATALITY_RATE,
    LINEAR_ROWS,
    FINITE_PREDICTIONS,
    LATEST_COUNTY_REPORTS,
    R2,
    RMSE,
    STATE_MODEL_ROWS,
)

STREAM_COUNTY_INGEST = f"""
SELECT * EXCLUDE (well_formed) FROM ({COUNTY_CSV_LOAD})
WHERE county IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
  AND deaths IS NOT NULL AND confirmed >= 0
"""

STREAM_STATE_FEATURES = f"""
SELECT state, count(*) AS n_reports, {STATE_FEATURE_AGGREGATES}
FROM (SELECT DISTINCT ON (report_id) * FROM {STATE_MODEL_ROWS}) GROUP BY state
"""

STREAM_COUNTY_LATEST = f"""
SELECT county_uid, report_id, report_date, state, county, confirmed, deaths,
       {FATALITY_RATE} AS fatality_rate
FROM {LATEST_COUNTY_REPORTS}
"""

STREAM_STATE_DAILY_TOTALS = f"""
SELECT state, report_date, count(*) AS n_counties, sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths
FROM {COUNTY_DAYS} GROUP BY state, report_date
"""

STREAM_RIDGE_SCORING = f"""
WITH dated AS (
    SELECT *, 0 AS fit, report_date <= max(report_date) OVER () - 14 AS is_history
    FROM {LINEAR_ROWS} WHERE report_date IS NOT NULL)
SELECT report_id, {SCORED_COLUMNS}
FROM dated JOIN {ridge_models("(FROM dated WHERE is_history)")} USING (fit)
WHERE NOT is_history
"""

STREAM_REGION_SUMMARY = REGION_TOTALS

STREAM_MODEL_METRICS = f"""
SELECT model, date_trunc('week', report_date)::DATE AS week_start, count(*) AS n_rows,
       {RMSE} AS rmse, {R2} AS r2, avg(residual) AS mean_residual
FROM {FINITE_PREDICTIONS} WHERE report_date IS NOT NULL GROUP BY model, week_start
"""

STREAM_PREDICTED_HOTSPOTS = f"""
FROM {AREA_PREDICTIONS}
QUALIFY row_number() OVER (PARTITION BY model, state ORDER BY avg_predicted DESC, county) = 1
"""
