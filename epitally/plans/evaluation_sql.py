"""DuckDB reference queries for the exact results of :mod:`epitally.plans.evaluation`."""

from epitally.plans.files_sql import PREDICTION_FOLDER_LOAD
from epitally.plans.shared_sql import FINITE_PREDICTIONS, MODEL_ORDER, R2, RMSE

_BEST_MODEL_FLAGS = f"""
    r2 IS NOT NULL
        AND row_number() OVER (ORDER BY r2 DESC NULLS LAST, {MODEL_ORDER}) = 1 AS best_r2,
    row_number() OVER (ORDER BY rmse, {MODEL_ORDER}) = 1 AS best_rmse"""

# Skip avg() when all values are equal, so that floating-point error cannot break ties.
_MEAN_ACTUAL = "if(min(actual) = max(actual), min(actual), avg(actual))"
_MEAN_PREDICTION = (
    "if(min(prediction) = max(prediction), min(prediction), avg(prediction))"
)

AREA_PREDICTIONS = f"""(
    SELECT model, state, county, count(*) AS n_rows, {_MEAN_PREDICTION} AS avg_predicted
    FROM model_predictions WHERE isfinite(prediction) AND state IS NOT NULL AND county IS NOT NULL
    GROUP BY model, state, county)"""

DIAGNOSE_MODELS = f"""
SELECT *, {_BEST_MODEL_FLAGS}
FROM (
    SELECT model, count(*) AS n_rows, {RMSE} AS rmse, {R2} AS r2,
           avg(residual) AS mean_residual, median(residual) AS median_residual
    FROM ({PREDICTION_FOLDER_LOAD}) WHERE residual IS NOT NULL GROUP BY model)
"""

MODEL_METRICS = f"""
SELECT *, {_BEST_MODEL_FLAGS}
FROM (SELECT model, count(*) AS n_rows, {RMSE} AS rmse, {R2} AS r2 FROM {FINITE_PREDICTIONS} GROUP BY model)
"""

MODEL_REPORT_TEXT = f"""
SELECT generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (
    SELECT list_concat(
        ['MODEL PERFORMANCE REPORT', repeat('=', 50), ''],
        flatten(list(['Model: ' || model,
                      'R2 Score: ' || coalesce(printf('%.6f', r2), 'n/a'),
                      printf('RMSE: %.6f', rmse), repeat('-', 50), ''] ORDER BY {MODEL_ORDER})),
        ['Highest R2: ' || coalesce(min(model) FILTER (best_r2), 'n/a'),
         'Lowest RMSE: ' || coalesce(min(model) FILTER (best_rmse), 'n/a')]) AS lines
    FROM ({MODEL_METRICS}))
"""

PREDICTION_PREVIEW = f"""
SELECT * FROM (SELECT DISTINCT model, row_id, state, county, actual, prediction FROM {FINITE_PREDICTIONS})
QUALIFY row_number() OVER (PARTITION BY model ORDER BY row_id) <= 10
"""

RESIDUAL_SUMMARY = f"""
SELECT model, count(*) AS n_rows, avg(residual) AS mean_residual,
       median(residual) AS median_residual
FROM {FINITE_PREDICTIONS} GROUP BY model
"""

RESIDUAL_HISTOGRAM = f"""
WITH ranges AS (
    SELECT model, count(*) AS n_model, if(min(residual) = max(residual), 0.5, 0) AS padding,
           min(residual) - padding AS lo, max(residual) + padding AS hi, (hi - lo) / 30 AS width
    FROM {FINITE_PREDICTIONS} GROUP BY model),
bins AS (
    SELECT *, lo + bin * width AS bin_low, if(bin = 29, hi, lo + (bin + 1) * width) AS bin_high
    FROM (SELECT *, unnest(range(30))::INTEGER AS bin FROM ranges))
SELECT bins.model, bin, bin_low, bin_high, count(residual) AS n_rows,
       n_rows / (n_model * width) AS density
FROM bins LEFT JOIN {FINITE_PREDICTIONS} m
  ON m.model = bins.model AND residual >= bin_low AND (residual < bin_high OR bin = 29)
GROUP BY bins.model, bin, bin_low, bin_high, n_model, width
"""

ACTUAL_PREDICTED_GRID = f"""
SELECT model,
       if(line_end > 0, least(greatest(floor(actual / line_end * 30), 0), 29), 0)::INTEGER
           AS actual_cell,
       if(line_end > 0, least(greatest(floor(prediction / line_end * 30), 0), 29), 0)::INTEGER
           AS predicted_cell,
       count(*) AS n_rows, line_end
FROM (SELECT *, max(greatest(actual, prediction)) OVER (PARTITION BY model) AS line_end
      FROM {FINITE_PREDICTIONS})
GROUP BY ALL
"""

LARGEST_ERRORS = f"""
SELECT model,
       row_number() OVER (PARTITION BY model ORDER BY abs(residual) DESC, row_id)::INTEGER AS place,
       row_id, state, county, actual, prediction, abs(residual) AS abs_error
FROM (SELECT DISTINCT * FROM {FINITE_PREDICTIONS})
QUALIFY place <= 10
"""

PREDICTED_HOTSPOTS = f"""
SELECT model,
       row_number() OVER (
           PARTITION BY model ORDER BY avg_predicted DESC, state, county)::INTEGER AS place,
       state, county, n_rows, avg_predicted
FROM {AREA_PREDICTIONS}
QUALIFY place <= 10
"""

HOTSPOT_HIT_RATE = f"""
SELECT *, avg((predicted_place <= 10)::INTEGER) OVER (PARTITION BY model) AS hit_rate
FROM (
    SELECT model,
           row_number() OVER (
               PARTITION BY model
               ORDER BY {_MEAN_ACTUAL} DESC, state, county)::INTEGER AS actual_place,
           state, county,
           row_number() OVER (
               PARTITION BY model
               ORDER BY {_MEAN_PREDICTION} DESC, state, county) AS predicted_place
    FROM {FINITE_PREDICTIONS} WHERE state IS NOT NULL AND county IS NOT NULL
    GROUP BY model, state, county)
WHERE actual_place <= 10
"""

STATE_BEST_MODEL = f"""
SELECT *, row_number() OVER (PARTITION BY state ORDER BY rmse, {MODEL_ORDER}) = 1 AS is_best
FROM (
    SELECT state, model, count(*) AS n_rows, {RMSE} AS rmse, {R2} AS r2
    FROM {FINITE_PREDICTIONS} GROUP BY state, model)
"""

METRICS_BY_CASE_BAND = f"""
SELECT model, if(actual < 1, 0, len(floor(actual)::HUGEINT::VARCHAR))::INTEGER AS band,
       count(*) AS n_rows, avg(residual) AS mean_residual, avg(abs(residual)) AS mean_abs_error,
       {RMSE} AS rmse
FROM {FINITE_PREDICTIONS} GROUP BY model, band
"""

MODEL_HEAD_TO_HEAD = f"""
WITH errors AS (SELECT DISTINCT row_id, model, abs(residual) AS miss FROM {FINITE_PREDICTIONS})
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.miss < b.miss) AS a_wins, count(*) FILTER (a.miss > b.miss) AS b_wins,
       count(*) FILTER (a.miss = b.miss) AS n_ties,
       sqrt(avg(a.miss * a.miss)) AS rmse_a, sqrt(avg(b.miss * b.miss)) AS rmse_b
FROM errors a JOIN errors b ON a.row_id = b.row_id AND a.model < b.model
GROUP BY a.model, b.model
"""
