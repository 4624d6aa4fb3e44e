"""DuckDB reference queries for the ridge models in :mod:`epitally.plans.regression`."""

from epitally.plans.shared_sql import LINEAR_ROWS, R2, RMSE


def ridge_models(training_relation: str) -> str:
    """Build SQL for one ridge model per ``fit`` value, by Cramer's rule on penalised covariances."""

    def penalised_variance(feature: str) -> str:
        return f"""CASE WHEN min({feature}) < max({feature}) AND min(confirmed) < max(confirmed)
            THEN var_pop({feature}) * (1 + 0.1 / stddev_pop(confirmed)) ELSE 1 END"""

    return f"""(
        SELECT fit, n_train,
               a * (d * f - e * e) - b * (b * f - e * c) + c * (b * e - d * c) AS det,
               (p * (d * f - e * e) - b * (q * f - e * r) + c * (q * e - d * r)) / det
                   AS coef_deaths,
               (a * (q * f - e * r) - p * (b * f - e * c) + c * (b * r - q * c)) / det AS coef_lat,
               (a * (d * r - q * e) - b * (b * r - q * c) + p * (b * e - d * c)) / det AS coef_lon,
               y - coef_deaths * x1 - coef_lat * x2 - coef_lon * x3 AS intercept
        FROM (
            SELECT fit, count(*) AS n_train, (min(confirmed) < max(confirmed))::INTEGER AS live,
                   avg(confirmed) AS y, avg(deaths) AS x1, avg(lat) AS x2, avg(lon) AS x3,
                   {penalised_variance("deaths")} AS a, {penalised_variance("lat")} AS d, {penalised_variance("lon")} AS f,
                   live * covar_pop(deaths, lat) AS b, live * covar_pop(deaths, lon) AS c,
                   live * covar_pop(lat, lon) AS e, covar_pop(deaths, confirmed) AS p,
                   covar_pop(lat, confirmed) AS q, covar_pop(lon, confirmed) AS r
            FROM {training_relation} GROUP BY fit))"""


SCORED_COLUMNS = """
    confirmed::DOUBLE AS actual,
    intercept + coef_deaths * deaths + coef_lat * lat + coef_lon * lon AS prediction,
    prediction - actual AS residual"""

RIDGE_FIT = f"""
WITH usable AS (SELECT *, 0 AS fit FROM {LINEAR_ROWS})
SELECT count(*) AS n_rows, intercept, coef_deaths, coef_lat, coef_lon, {RMSE} AS rmse, {R2} AS r2
FROM (SELECT *, {SCORED_COLUMNS} FROM usable JOIN {ridge_models("usable")} USING (fit))
GROUP BY intercept, coef_deaths, coef_lat, coef_lon
"""

RIDGE_PER_STATE = f"""
WITH fitted AS (
    SELECT *, CASE WHEN min(deaths) OVER s < max(deaths) OVER s
                    AND min(confirmed) OVER s < max(confirmed) OVER s
              THEN regr_slope(confirmed, deaths) OVER s / (1 + 0.1 / stddev_pop(confirmed) OVER s)
              ELSE 0 END AS coef_deaths,
           avg(confirmed) OVER s - coef_deaths * avg(deaths) OVER s AS intercept,
           intercept + coef_deaths * deaths - confirmed AS residual
    FROM {LINEAR_ROWS} WINDOW s AS (PARTITION BY state))
SELECT state, count(*) AS n_rows, min(intercept) AS intercept, min(coef_deaths) AS coef_deaths,
       {RMSE} AS rmse
FROM fitted GROUP BY state
"""

RIDGE_WEEKLY_BACKTEST = f"""
WITH dated AS (
    SELECT *, date_trunc('week', report_date)::DATE AS week_start
    FROM {LINEAR_ROWS} WHERE report_date IS NOT NULL),
history AS (FROM dated JOIN (SELECT DISTINCT week_start AS fit FROM dated) ON week_start < fit)
SELECT week_start, n_train, count(*) AS n_test, {RMSE} AS rmse, {R2} AS r2
FROM (SELECT *, {SCORED_COLUMNS} FROM dated JOIN {ridge_models("history")} ON fit = week_start)
GROUP BY week_start, n_train
"""
