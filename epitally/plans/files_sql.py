"""DuckDB reference queries for :mod:`epitally.plans.files`."""

from epitally.plans.shared_sql import (
    COMPARISON_ROWS,
    DECIMAL_PATTERN,
    csv_lines,
    integer_field,
    name_field,
    number_field,
    ratio_field,
)

SNAPSHOT_CSV_LOAD = f"""
SELECT file_id, line_no, {name_field(1)} AS country,
       {integer_field(2)} AS confirmed, {integer_field(3)} AS deaths,
       {integer_field(4)} AS recovered, {integer_field(5)} AS active,
       {integer_field(6)} AS new_cases, {integer_field(7)} AS new_deaths,
       {integer_field(8)} AS new_recovered, {ratio_field(9)} AS deaths_per_100_cases,
       {ratio_field(10)} AS recovered_per_100_cases, {ratio_field(11)} AS deaths_per_100_recovered,
       {integer_field(12)} AS confirmed_last_week, {integer_field(13)} AS week_change,
       {ratio_field(14)} AS week_pct_increase, {name_field(15)} AS who_region
FROM {csv_lines("snapshot_files")} WHERE len(f) = 15
"""

COUNTY_CSV_LOAD = f"""
SELECT file_id, line_no, f IS NOT NULL AS well_formed, {integer_field(1)} AS county_uid,
       {name_field(2)} AS county, {name_field(3)} AS state, {name_field(4)} AS country,
       {number_field(5)} AS lat, {number_field(6)} AS lon,
       CASE WHEN strftime(TRY_CAST(f[7] AS DATE), '%Y-%m-%d') = f[7] AND len(f[7]) = 10
             AND f[7] >= '0001' THEN TRY_CAST(f[7] AS DATE) END AS report_date,
       {integer_field(8)} AS confirmed, {integer_field(9)} AS deaths
FROM (SELECT * REPLACE (CASE WHEN len(f) = 9 THEN f END AS f) FROM {csv_lines("county_files")})
"""

COUNTY_MALFORMED_LINES = f"""
SELECT file_id, file_name, line_no, line, len(f)::INTEGER AS n_fields
FROM {csv_lines("county_files")} WHERE len(f) <> 9
"""

CSV_TYPE_INFERENCE = f"""
WITH field_values AS (
    SELECT generate_subscripts(f, 1) AS field_no, trim(unnest(f), ' ') AS v
    FROM {csv_lines("snapshot_files")} WHERE len(f) = 15),
classes AS (
    SELECT field_no, CASE
        WHEN v = '' THEN 0
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL THEN 1
        WHEN regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL THEN 2
        WHEN regexp_full_match(v, {DECIMAL_PATTERN}) OR v IN ('inf', 'NaN') THEN 3
        ELSE 4 END AS width
    FROM field_values)
SELECT field_no::INTEGER AS field_no,
       count(*) FILTER (width = 0) AS n_empty, count(*) FILTER (width = 1) AS n_int,
       count(*) FILTER (width = 2) AS n_bigint, count(*) FILTER (width = 3) AS n_double,
       count(*) FILTER (width = 4) AS n_text,
       coalesce(['int', 'bigint', 'double'][max(width)], 'string') AS inferred_type
FROM range(1, 16) fields(field_no) LEFT JOIN classes USING (field_no)
GROUP BY field_no
"""

PREDICTION_FOLDER_LOAD = f"""
WITH data_files AS (
    SELECT model, content
    FROM prediction_files JOIN (VALUES
        ('predictions_lr', 'Linear Regression'),
        ('predictions_rf', 'Random Forest'),
        ('predictions_cv', 'Cross Validation')) models(folder, model) USING (folder)
    WHERE ends_with(file_name, '.csv'))
SELECT model, {number_field(1)} AS actual, {number_field(2)} AS prediction,
       prediction - actual AS residual, abs(residual) AS abs_error
FROM {csv_lines("data_files")} WHERE len(f) = 2
"""

PREDICTION_EXPORT = "SELECT model, actual, prediction FROM model_predictions"

COUNTY_CLEAN_EXPORT = f"""
SELECT report_id, county_uid, county, state, country, lat, lon, report_date, confirmed, deaths
FROM {COMPARISON_ROWS} WHERE '' NOT IN (county, state, country)
"""
