"""DuckDB reference queries for :mod:`epitally.plans.audits`."""

from epitally.plans.features_sql import STATE_FEATURES
from epitally.plans.shared_sql import (
    COMPARISON_ROWS,
    HOTSPOT_ROWS,
    LATEST_COUNTY_REPORTS,
    standing,
)

COUNTY_CLEANING_AUDIT = """
WITH checked AS (
    SELECT *, confirmed IS NOT NULL AND deaths IS NOT NULL AS counted,
              state IS NOT NULL AND county IS NOT NULL AS has_names,
              coalesce(NOT isnan(lat) AND NOT isnan(lon), false) AS located
    FROM county_daily),
outcomes AS (
    SELECT state, confirmed, unnest(['comparison', 'state_model', 'hotspot']) AS rule_set,
           unnest([counted AND has_names AND country IS NOT NULL,
                   counted AND located,
                   counted AND has_names AND located]) AS complete
    FROM checked)
SELECT state, rule_set, count(*) AS n_rows, count(*) FILTER (NOT complete) AS n_incomplete,
       count(*) FILTER (complete AND confirmed < 0 AND rule_set = 'comparison') AS n_negative,
       n_rows - n_incomplete - n_negative AS n_kept
FROM outcomes GROUP BY state, rule_set
"""

COUNTY_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL) AS n_null,
           count(*) FILTER (NOT isfinite({name})) AS n_not_finite, count(v) AS n_finite,
           count(*) FILTER (v < 0) AS n_negative, count(*) FILTER (v = 0) AS n_zero,
           min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value,
           stddev_samp(v) AS std_value
    FROM (SELECT *, CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS v FROM county_daily)"""
    for name in ("confirmed", "deaths", "lat", "lon")
)

COUNTY_FEED_AUDIT = f"""
WITH standing AS (
    SELECT report_id, true AS stands,
           confirmed < lag(confirmed) OVER (PARTITION BY county_uid ORDER BY report_date) AS falls
    FROM {standing("county_daily")}),
feed AS (
    SELECT *, CASE WHEN county_uid IS NOT NULL
              THEN make_timestamp(epoch_us(received_at))::DATE - report_date END AS delay
    FROM county_daily LEFT JOIN standing USING (report_id))
SELECT state, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
       count(DISTINCT report_id) FILTER (delay IS NOT NULL AND stands IS NULL) AS n_superseded,
       count(DISTINCT report_id) FILTER (falls) AS n_falls, max(delay)::INTEGER AS max_delay_days
FROM feed GROUP BY state
"""

SNAPSHOT_CONSISTENCY_AUDIT = """
FROM (
    SELECT country,
           unnest(['active', 'week_change', 'deaths_per_100_cases', 'recovered_per_100_cases',
                   'deaths_per_100_recovered', 'week_pct_increase']) AS column_name,
           unnest([active, week_change, deaths_per_100_cases, recovered_per_100_cases,
                   deaths_per_100_recovered, week_pct_increase]) AS stated,
           unnest([confirmed - deaths - recovered,
                   confirmed - confirmed_last_week,
                   if(confirmed > 0, deaths / confirmed * 100, NULL),
                   if(confirmed > 0, recovered / confirmed * 100, NULL),
                   if(recovered > 0, deaths / recovered * 100, NULL),
                   if(confirmed_last_week > 0, week_change / confirmed_last_week * 100, NULL)
                  ]) AS expected
    FROM country_totals)
WHERE expected IS NOT NULL AND (NOT isfinite(stated) OR abs(stated - expected) > 0.0051)
"""

COUNTRY_RECONCILIATION = f"""
SELECT *, county_confirmed - snapshot_confirmed AS difference
FROM (
    SELECT country, count(*) AS n_counties, sum(confirmed)::BIGINT AS county_confirmed,
           (SELECT max(t.confirmed) FROM country_totals t WHERE t.country = newest.country)
               AS snapshot_confirmed
    FROM {LATEST_COUNTY_REPORTS} newest WHERE country IS NOT NULL GROUP BY country)
"""

_JOBS = (
    ("comparison", COMPARISON_ROWS, "confirmed", "confirmed deaths"),
    ("hotspot", HOTSPOT_ROWS, "confirmed", "lat lon deaths"),
    (
        "state_model",
        f"({STATE_FEATURES})",
        "total_confirmed",
        "avg_lat avg_lon avg_confirmed avg_deaths total_confirmed total_deaths",
    ),
)

LABEL_LEAK_CHECK = " UNION ALL ".join(
    f"""
    SELECT '{job}' AS job, '{feature}' AS feature, count(*) AS n_obs,
           CASE WHEN min({feature}) < max({feature}) AND min({label}) < max({label})
                THEN corr({feature}, {label}) END AS correlation,
           coalesce(bool_and({feature} = {label}), true) AS equals_label
    FROM {source_sql}"""
    for job, source_sql, label, features in _JOBS
    for feature in features.split()
)
