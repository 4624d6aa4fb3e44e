"""DuckDB reference queries for the exact (non-approximate) results of :mod:`epitally.plans.counties`."""

from epitally.plans.shared_sql import (
    COUNTY_DAYS,
    FATALITY_RATE,
    HOTSPOT_ROWS,
    LATEST_COUNTY_REPORTS,
    STATE_MODEL_ROWS,
    standing,
)

COUNTY_SNAPSHOT_BUILD = f"""
WITH days AS {COUNTY_DAYS}
SELECT county_uid, report_date, state, county, confirmed, deaths, confirmed_last_week,
       confirmed - confirmed_last_week AS week_change,
       week_change / nullif(confirmed_last_week, 0) * 100 AS week_pct_increase,
       {FATALITY_RATE} AS fatality_rate
FROM (
    SELECT *, (
        SELECT arg_max(days.confirmed, days.report_date) FROM days
        WHERE days.county_uid = newest.county_uid AND days.report_date <= newest.report_date - 7
    ) AS confirmed_last_week
    FROM {LATEST_COUNTY_REPORTS} newest)
"""

STATE_LATEST_SUMMARY = f"""
SELECT state, count(*) AS n_counties, sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths, avg({FATALITY_RATE}) AS avg_fatality_rate,
       first(county_uid ORDER BY confirmed DESC, county_uid) AS top_county_uid,
       max(confirmed) AS top_confirmed
FROM {LATEST_COUNTY_REPORTS} GROUP BY state
"""

COUNTY_NEW_CASES = f"""
WITH days AS {COUNTY_DAYS}
SELECT d.county_uid, d.report_date, d.confirmed,
       d.confirmed - lag(d.confirmed) OVER county AS new_cases,
       d.deaths - lag(d.deaths) OVER county AS new_deaths,
       (d.report_date - lag(d.report_date) OVER county)::INTEGER AS gap_days,
       d.confirmed - week_ago.confirmed AS week_change
FROM days d LEFT JOIN days week_ago
  ON week_ago.county_uid = d.county_uid AND week_ago.report_date = d.report_date - 7
WINDOW county AS (PARTITION BY d.county_uid ORDER BY d.report_date)
"""

WEEKLY_TOP_STATES = f"""
WITH closing AS (
    SELECT *, date_trunc('week', report_date)::DATE AS week_start FROM {COUNTY_DAYS}
    QUALIFY report_date = max(report_date) OVER (PARTITION BY county_uid, week_start)),
changes AS (
    SELECT week_start, state,
           confirmed - lag(confirmed) OVER (PARTITION BY county_uid ORDER BY week_start) AS change
    FROM closing)
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY sum(change) DESC, state NULLS LAST)::INTEGER AS place,
       state, sum(change)::BIGINT AS week_change, count(*) AS n_counties
FROM changes WHERE change IS NOT NULL GROUP BY week_start, state
QUALIFY place <= 3
"""

STATE_TOP_COUNTIES = f"""
SELECT state,
       row_number() OVER (
           PARTITION BY state ORDER BY avg(confirmed) DESC, county)::INTEGER AS place,
       county, count(*) AS n_rows, avg(confirmed) AS avg_confirmed
FROM {HOTSPOT_ROWS} GROUP BY state, county
QUALIFY place <= 10
"""

COUNTY_DAILY_UPSERT = f"""
SELECT county_uid, report_date, report_id, county, state, confirmed, deaths
FROM {standing("county_daily")}
"""

STATE_FEATURE_AGGREGATES = """
    sum(confirmed)::BIGINT AS total_confirmed, sum(deaths)::BIGINT AS total_deaths,
    avg(confirmed) AS avg_confirmed, avg(deaths) AS avg_deaths,
    avg(lat) AS avg_lat, avg(lon) AS avg_lon"""

STATE_FEATURES_REFRESH = f"""
SELECT state, count(*) AS n_rows, {STATE_FEATURE_AGGREGATES} FROM {standing(STATE_MODEL_ROWS)} GROUP BY state
"""
