"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

FATALITY_RATE = "CASE WHEN confirmed > 0 THEN deaths / confirmed * 100 ELSE 0 END"
RECOVERY_RATE = "CASE WHEN confirmed > 0 THEN recovered / confirmed * 100 ELSE 0 END"

COMPARISON_ROWS = """(
    FROM county_daily
    WHERE county IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
      AND deaths IS NOT NULL AND confirmed >= 0)"""

STATE_MODEL_ROWS = """(
    FROM county_daily
    WHERE confirmed IS NOT NULL AND deaths IS NOT NULL AND isfinite(lat) AND isfinite(lon))"""

HOTSPOT_ROWS = (
    f"(FROM {STATE_MODEL_ROWS} WHERE state IS NOT NULL AND county IS NOT NULL)"
)

LINEAR_ROWS = f"(FROM {STATE_MODEL_ROWS} WHERE confirmed >= 0)"


def standing(reports_relation: str) -> str:
    """Build SQL that deduplicates reports, keeping the latest received per county and day."""
    return f"""(
        FROM {reports_relation} WHERE county_uid IS NOT NULL AND report_date IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY county_uid, report_date ORDER BY received_at DESC, report_id DESC) = 1)"""


COUNTY_DAYS = standing("(FROM county_daily WHERE confirmed >= 0)")

LATEST_COUNTY_REPORTS = f"""(
    FROM {COUNTY_DAYS} QUALIFY report_date = max(report_date) OVER (PARTITION BY county_uid))"""

FINITE_PREDICTIONS = """(
    SELECT *, prediction - actual AS residual
    FROM model_predictions WHERE isfinite(actual) AND isfinite(prediction))"""

# Skip avg() when all absolute errors are equal, so that floating-point error cannot break ties.
RMSE = """if(min(abs(residual)) = max(abs(residual)), min(abs(residual)),
             sqrt(avg(residual * residual)))"""
R2 = "CASE WHEN min(actual) < max(actual) THEN 1 - avg(residual * residual) / var_pop(actual) END"

MODEL_ORDER = """
    list_position(['Linear Regression', 'Random Forest', 'Cross Validation'], model) NULLS LAST,
    model"""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def round_two_decimals(expr: str) -> str:
    """Build SQL that rounds half-up as a decimal; plain ``round`` would use the binary value."""
    return f"round(({expr})::DECIMAL(38, 10), 2)::DOUBLE"


def csv_lines(files_relation: str) -> str:
    """Build SQL for the non-empty lines after each file's header, split into field list ``f``."""
    return rf"""(
        SELECT *, list_transform(
            regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
            lambda v: CASE WHEN v[1] = '"' THEN replace(v[2:-2], '""', '"') ELSE v END) AS f
        FROM (
            SELECT * EXCLUDE (content, lines),
                   generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
            FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS lines FROM {files_relation}))
        WHERE line_no > 1 AND line <> '')"""


def name_field(position: int) -> str:
    return f"nullif(f[{position}], '')"


def number_field(position: int) -> str:
    value = f"TRY_CAST(f[{position}] AS DOUBLE)"
    is_number = (
        f"regexp_full_match(f[{position}], {DECIMAL_PATTERN}) AND isfinite({value})"
    )
    return f"CASE WHEN {is_number} THEN {value} END"


def ratio_field(position: int) -> str:
    return f"if(trim(f[{position}]) = 'inf', 'inf'::DOUBLE, {number_field(position)})"


def integer_field(position: int) -> str:
    return rf"""CASE WHEN regexp_full_match(f[{position}], ' *[+-]?[0-9]+(\.[0-9]*)? *')
        THEN TRY_CAST(split_part(f[{position}], '.', 1) AS BIGINT)
        ELSE TRY_CAST(trunc({number_field(position)}) AS BIGINT) END"""
