"""DuckDB reference queries for :mod:`epitally.plans.countries`."""

from epitally.plans.files_sql import SNAPSHOT_CSV_LOAD
from epitally.plans.shared_sql import FATALITY_RATE, RECOVERY_RATE, round_two_decimals

_METRIC_VALUES = f"""(
    UNPIVOT (
        SELECT country, who_region, confirmed::DOUBLE AS confirmed, deaths::DOUBLE AS deaths,
               recovered::DOUBLE AS recovered, week_change::DOUBLE AS week_change,
               {FATALITY_RATE} AS fatality_rate, {RECOVERY_RATE} AS recovery_rate
        FROM country_totals)
    ON confirmed, deaths, recovered, week_change, fatality_rate, recovery_rate
    INTO NAME metric VALUE value)"""

_SNAPSHOT_FACTS_SQL = f"""
entries AS (
    SELECT unnest(['most_confirmed', 'most_deaths', 'largest_week_change',
                   'highest_fatality_rate', 'highest_recovery_rate']) AS fact,
           country AS name,
           unnest([confirmed, deaths, week_change, {FATALITY_RATE}, {RECOVERY_RATE}]) AS value
    FROM snapshot
    UNION ALL
    SELECT unnest(['total_week_change', 'mean_week_pct_increase',
                   'mean_deaths_in_hundreds', 'mean_recovered_in_hundreds']),
           NULL,
           unnest([sum(week_change)::DOUBLE,
                   {round_two_decimals("avg(week_pct_increase) FILTER (isfinite(week_pct_increase))")},
                   {round_two_decimals("avg(deaths) / 100")}, {round_two_decimals("avg(recovered) / 100")}])
    FROM snapshot
    UNION ALL
    SELECT 'top_region', who_region, sum(week_change)::DOUBLE FROM snapshot GROUP BY who_region)
SELECT fact,
       row_number() OVER (PARTITION BY fact ORDER BY value DESC, name NULLS LAST)::INTEGER AS place,
       name, value
FROM entries WHERE isfinite(value)
QUALIFY place <= CASE WHEN fact = 'top_region' THEN 3 ELSE 1 END
"""

SNAPSHOT_REPORT = (
    f"WITH snapshot AS MATERIALIZED ({SNAPSHOT_CSV_LOAD}), {_SNAPSHOT_FACTS_SQL}"
)

SNAPSHOT_REPORT_TEXT = f"""
WITH facts AS (WITH snapshot AS (FROM country_totals), {_SNAPSHOT_FACTS_SQL}),
layout(position, label, fact, form) AS (VALUES
    (1, 'Data Analysis Report', NULL, NULL),
    (2, repeat('=', 60), NULL, NULL),
    (3, 'Most confirmed: ', 'most_confirmed', '{{0}} ({{1}} cases)'),
    (4, 'Most deaths: ', 'most_deaths', '{{0}} ({{1}} deaths)'),
    (5, 'Highest fatality: ', 'highest_fatality_rate', '{{0}} ({{2}}%)'),
    (6, repeat('=', 60), NULL, NULL),
    (7, 'Weekly change: ', 'total_week_change', '{{1}}'),
    (8, 'Largest change: ', 'largest_week_change', '{{0}} ({{1}})'),
    (9, 'Mean increase: ', 'mean_week_pct_increase', '{{2}}%'),
    (10, 'Top regions:', NULL, NULL),
    (11, '', 'top_region', '{{0}}: {{1}}'),
    (12, repeat('=', 60), NULL, NULL),
    (13, 'Mean deaths/100: ', 'mean_deaths_in_hundreds', '{{2}}'),
    (14, 'Mean recovered/100: ', 'mean_recovered_in_hundreds', '{{2}}'),
    (15, 'Highest fatality: ', 'highest_fatality_rate', '{{0}} ({{2}}%)'),
    (16, 'Highest recovery: ', 'highest_recovery_rate', '{{0}} ({{2}}%)'),
    (17, repeat('=', 60), NULL, NULL))
SELECT row_number() OVER (ORDER BY position, place)::INTEGER AS line_no,
       label || CASE WHEN fact IS NULL THEN '' WHEN value IS NULL THEN 'n/a'
                     ELSE format(form, coalesce(name, 'n/a'), value::HUGEINT::VARCHAR,
                                 printf('%.2f', {round_two_decimals("value")})) END AS line
FROM layout LEFT JOIN facts USING (fact) WHERE label <> '' OR value IS NOT NULL
"""

COUNTRY_RATES = f"""
SELECT country, who_region, confirmed, deaths, recovered,
       {FATALITY_RATE} AS fatality_rate, {RECOVERY_RATE} AS recovery_rate
FROM country_totals
"""

REGION_TOTALS = f"""
SELECT who_region, count(*) AS n_rows, sum(confirmed)::BIGINT AS total_confirmed,
       sum(deaths)::BIGINT AS total_deaths, sum(recovered)::BIGINT AS total_recovered,
       sum(week_change)::BIGINT AS total_week_change,
       {round_two_decimals(f"avg({FATALITY_RATE})")} AS avg_fatality_rate
FROM country_totals GROUP BY who_region
"""

REGION_SUMMARY = f"SELECT * EXCLUDE (n_rows, total_week_change) FROM ({REGION_TOTALS})"

COUNTRY_LEADERS = f"""
SELECT metric, min(country) AS country, value, count(DISTINCT country) AS n_tied
FROM (FROM {_METRIC_VALUES} QUALIFY value = max(value) OVER (PARTITION BY metric))
GROUP BY metric, value
"""

REGION_TOP_COUNTRIES = f"""
SELECT who_region, metric,
       row_number() OVER (
           PARTITION BY who_region, metric ORDER BY value DESC, country)::INTEGER AS place,
       country, value
FROM (SELECT who_region, metric, country, max(value) AS value FROM {_METRIC_VALUES} GROUP BY ALL)
QUALIFY place <= 3
"""

REGION_WEEKLY_TREND = """
SELECT *, total_week_change / nullif(sum(total_week_change) OVER (), 0) AS share_of_world,
       row_number() OVER (
           ORDER BY total_week_change DESC NULLS LAST, who_region NULLS LAST)::INTEGER AS place
FROM (
    SELECT who_region, sum(week_change)::BIGINT AS total_week_change,
           avg(week_pct_increase) FILTER (isfinite(week_pct_increase)) AS mean_week_pct_increase
    FROM country_totals GROUP BY who_region)
"""

TOP_GROWTH_REGIONS = f"""
SELECT who_region, total_week_change, place FROM ({REGION_WEEKLY_TREND})
WHERE place <= 3 AND total_week_change IS NOT NULL
"""

REGION_RATE_COMPARISON = f"""
SELECT CASE WHEN grouping(who_region) = 1 THEN 'world' ELSE 'region' END AS scope, who_region,
       avg(deaths / 100) AS deaths_in_hundreds, avg(recovered / 100) AS recovered_in_hundreds,
       avg({FATALITY_RATE}) AS mean_fatality_rate, avg({RECOVERY_RATE}) AS mean_recovery_rate,
       sum(deaths) FILTER (confirmed > 0)
           / sum(confirmed) FILTER (confirmed > 0 AND deaths IS NOT NULL)
           * 100 AS pooled_fatality_rate,
       sum(recovered) FILTER (confirmed > 0)
           / sum(confirmed) FILTER (confirmed > 0 AND recovered IS NOT NULL)
           * 100 AS pooled_recovery_rate
FROM country_totals GROUP BY ROLLUP (who_region)
"""
