"""DuckDB reference queries for the exact results of :mod:`epitally.plans.features`."""

from epitally.plans.shared_sql import HOTSPOT_ROWS, STATE_MODEL_ROWS


def _z_score(column: str, fit_condition: str = "true") -> str:
    def window_aggregate(function_name: str) -> str:
        return f"{function_name}({column}) FILTER ({fit_condition}) OVER ()"

    return f"""CASE WHEN {window_aggregate("min")} < {window_aggregate("max")}
        THEN ({column} - {window_aggregate("avg")}) / {window_aggregate("stddev_samp")} ELSE 0 END"""


STATE_FEATURES = f"""
SELECT state, avg(confirmed) AS avg_confirmed, sum(confirmed)::DOUBLE AS total_confirmed,
       avg(deaths) AS avg_deaths, sum(deaths)::DOUBLE AS total_deaths,
       if(min(lat) = max(lat), min(lat), avg(lat)) AS avg_lat,
       if(min(lon) = max(lon), min(lon), avg(lon)) AS avg_lon
FROM {STATE_MODEL_ROWS} GROUP BY state
"""

STATE_FEATURES_SCALED = f"""
SELECT state, total_confirmed AS label,
       {_z_score("avg_lat")} AS z_avg_lat, {_z_score("avg_lon")} AS z_avg_lon,
       {_z_score("avg_confirmed")} AS z_avg_confirmed,
       {_z_score("total_confirmed")} AS z_total_confirmed,
       {_z_score("avg_deaths")} AS z_avg_deaths, {_z_score("total_deaths")} AS z_total_deaths
FROM ({STATE_FEATURES})
"""

CATEGORY_INDEX = f"""
SELECT column_name, name, count(*) AS n_rows,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, name) - 1 AS name_index
FROM (SELECT unnest(['state', 'county']) AS column_name, unnest([state, county]) AS name
      FROM {HOTSPOT_ROWS})
GROUP BY column_name, name
"""

COUNTY_FEATURE_VECTORS = f"""
WITH usable AS (
    SELECT *, report_date <= max(report_date) OVER () - 14 AS is_train
    FROM {HOTSPOT_ROWS} WHERE report_date IS NOT NULL),
states AS (
    SELECT state, row_number() OVER (ORDER BY count(*) DESC, state) - 1 AS state_rank
    FROM usable WHERE is_train GROUP BY state),
counties AS (
    SELECT county, row_number() OVER (ORDER BY count(*) DESC, county) - 1 AS county_rank
    FROM usable WHERE is_train GROUP BY county),
encoded AS (
    SELECT *, coalesce(state_rank, (SELECT count(*) FROM states)) AS state_index,
              coalesce(county_rank, (SELECT count(*) FROM counties)) AS county_index
    FROM usable LEFT JOIN states USING (state) LEFT JOIN counties USING (county))
SELECT report_id, is_train, state_index, county_index,
       {_z_score("lat", "is_train")} AS z_lat, {_z_score("lon", "is_train")} AS z_lon,
       {_z_score("state_index", "is_train")} AS z_state,
       {_z_score("county_index", "is_train")} AS z_county,
       {_z_score("deaths", "is_train")} AS z_deaths
FROM encoded
"""
