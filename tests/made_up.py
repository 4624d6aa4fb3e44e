"""Builders for small test tables. All locations, counts and malformed files are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from epitally.sources.schemas import COUNTY_CSV, SNAPSHOT_CSV, TABLE_SCHEMAS

MONDAY = date(2024, 1, 1)
SNAPSHOT_HEADER = ",".join(field.header for field in SNAPSHOT_CSV)
COUNTY_HEADER = ",".join(field.header for field in COUNTY_CSV)
PREDICTION_HEADER = "Confirmed,prediction"

# U+FF21 sorts before U+20BB7 by code point, but after it by UTF-16 code unit.
NAMES = ["Alba", "alba", " Alba", "Alba ", "Café", "Cafe\u0301", "\uff21", "\U00020bb7"]
NAMES += ['Port "Old", Upper', "back\\slash", "#1", "null", ""]
MODELS = [
    "Linear Regression",
    "Random Forest",
    "Cross Validation",
    "a/b=c%",
    "007",
    "",
    "Ü" * 200,
]

# Synthetic field values that are deliberately unusual or malformed.
NUMBER_TEXTS = ["", "n/a", "NaN", "inf", "Infinity", '"1,234"', "5%"]
NUMBER_TEXTS += ["1d", "0x10", "\u0663", ".", "-"]
NUMBER_TEXTS += [
    " 42 ",
    '"17"',
    "+8",
    "007",
    "12.7",
    "-12.7",
    "3.",
    ".5",
    "1.20E+03",
    "25e-1",
]
NUMBER_TEXTS += ["2147483648", "9223372036854775808", "1e19", "\t5", "0", "-3"]
DATE_TEXTS = [
    "2024-02-29",
    "2023-02-29",
    "2024-3-5",
    "03/05/2024",
    " 2024-03-05",
    "0000-01-01",
    "",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name, rows):
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    )


def write_part_file(data_dir, table_name, rows, part_id):
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True, parents=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{part_id}.parquet"
    )
    return str(table_dir)


def write_tables(data_dir, tables, parts=3):
    for table_name, rows in tables.items():
        for part_id in range(parts):
            write_part_file(data_dir, table_name, rows[part_id::parts], part_id)
    return str(data_dir)


def report(report_id, day=0, hour=0, **overrides):
    """Build a county report dated ``day`` days after :data:`MONDAY`, received ``hour`` hours later."""
    return {
        "report_id": report_id,
        "county_uid": 1,
        "county": "Elm",
        "state": "North",
        "country": "Alba",
        "lat": 10.1,
        "lon": 20.7,
        "report_date": MONDAY + timedelta(days=day),
        "confirmed": 100,
        "deaths": 3,
        "received_at": datetime(2024, 1, 1, tzinfo=UTC)
        + timedelta(days=day, hours=hour),
    } | overrides


def _make_file_record(file_id, header, lines, ending="\n", **overrides):
    return {
        "file_id": file_id,
        "file_name": f"part-{file_id}.csv",
        "landed_at": datetime(2024, 4, 1, tzinfo=UTC),
        "content": ending.join([header, *lines]),
    } | overrides


def _make_prediction_files(lines):
    folders = ["predictions_lr", "predictions_rf", "predictions_cv"]
    return [
        _make_file_record(-n, PREDICTION_HEADER, lines, folder=name)
        for n, name in enumerate(folders, 1)
    ]


def make_empty_tables():
    """Build empty tables, except for the one prediction line per model that diagnostics require."""
    return {name: [] for name in TABLE_SCHEMAS} | {
        "prediction_files": _make_prediction_files(["1,2"])
    }


def make_uniform_tables():
    """Build tables in which only keys vary, so every variance is zero and every ranking is tied."""
    locations = [{"state": NAMES[n % 7], "county": NAMES[n % 5]} for n in range(200)]
    counts = {"confirmed": 800, "deaths": 1, "recovered": 0, "week_change": 0}
    prediction_values = {"actual": 0.1, "prediction": 0.7, "report_date": MONDAY}
    return {
        "county_daily": [
            report(n, n % 29, county_uid=n % 6, **location)
            for n, location in enumerate(locations)
        ],
        "country_totals": [
            {"country": location["state"], "who_region": location["county"], **counts}
            for location in locations
        ],
        "model_predictions": [
            {"row_id": n, "model": model, **location, **prediction_values}
            for n, location in enumerate(locations)
            for model in MODELS[1:5]
        ],
        "snapshot_files": [
            _make_file_record(
                1, SNAPSHOT_HEADER, ["," * 14, "B" + "," * 14, "A" + "," * 14]
            )
        ],
        "county_files": [_make_file_record(1, COUNTY_HEADER, ["," * 8] * 3)],
        "prediction_files": _make_prediction_files(["0.1,0.7"] * 7),
    }


def make_edge_case_tables(seed=7):
    """Build tables with many duplicates, revisions, ties, similar names, nulls and malformed values."""
    rng = random.Random(seed)
    return {
        "county_daily": _add_duplicates(
            rng, [_make_edge_case_report(rng, n) for n in range(900)]
        ),
        "country_totals": _add_duplicates(
            rng, [_make_edge_case_country(rng) for _ in range(150)]
        ),
        "model_predictions": _add_duplicates(rng, _make_edge_case_predictions(rng)),
        "snapshot_files": _make_edge_case_files(
            rng, SNAPSHOT_HEADER, "t" + "n" * 13 + "t"
        ),
        "county_files": _make_edge_case_files(rng, COUNTY_HEADER, "ntttnndnn"),
        "prediction_files": _make_edge_case_prediction_files(rng),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _corrupt_row(rng, row, protected_columns):
    def maybe_corrupt(value):
        bad_values = (
            [None, math.nan, math.inf, -math.inf]
            if isinstance(value, float)
            else [None]
        )
        return rng.choice(bad_values) if rng.random() < 0.06 else value

    return {
        name: value if name in protected_columns else maybe_corrupt(value)
        for name, value in row.items()
    }


def _make_edge_case_report(rng, report_id):
    county_uid = rng.randrange(25)
    deaths = rng.randrange(-1, 12)
    row = report(
        report_id,
        day=rng.randrange(-3, 36),
        hour=rng.choice([-1, 23, 24, 24, 500]),
        county_uid=county_uid,
        county=NAMES[county_uid % len(NAMES)],
        state=rng.choice(NAMES) if rng.random() < 0.2 else NAMES[county_uid % 2],
        country=NAMES[county_uid % 4],
        lat=county_uid / 10,
        lon=rng.uniform(-180, 180),
        confirmed=deaths * 10 + rng.randrange(3) * 5,
        deaths=deaths,
    )
    return _corrupt_row(rng, row, ["report_id", "received_at"])


def _make_edge_case_country(rng):
    counts = [-5, 0, 1, 2, 8, 10, 800]
    ratios = [0.0, 12.5, 12.505, 12.51, 100.0]
    row = {
        field.name: rng.choice(counts if field.kind.sql_type == "bigint" else ratios)
        for field in SNAPSHOT_CSV
    }
    names = {"country": rng.choice(NAMES[1:]), "who_region": rng.choice(NAMES)}
    return _corrupt_row(rng, row | names, ["country"])


def _make_edge_case_predictions(rng):
    rows = []
    for row_id in range(250):
        actual = rng.choice([-2.0, 0.0, 0.5, 1.0, 9.0, 10.0, 999.0, 1000.0])
        location = {"state": rng.choice(NAMES[4:8]), "county": rng.choice(NAMES)}
        for model in rng.sample(MODELS, 4):
            row = {
                "row_id": row_id,
                "model": model,
                "report_date": MONDAY + timedelta(days=row_id % 20 - 3),
                "actual": actual,
                "prediction": actual + rng.randrange(-15, 16) / 4,
            }
            rows.append(_corrupt_row(rng, row | location, ["row_id", "model"]))
    return rows


def _make_edge_case_files(rng, header, field_types):
    """Build CSV file records whose fields follow ``field_types``: (t)ext, (n)umber or (d)ate."""

    def make_field(field_type):
        if field_type == "d":
            return rng.choice(DATE_TEXTS)
        if field_type == "n":
            valid_number = str(rng.randrange(50))
            return rng.choice(NUMBER_TEXTS) if rng.random() < 0.4 else valid_number
        name = rng.choice(NAMES)
        quoted = '"' + name.replace('"', '""') + '"'
        return quoted if "," in name or rng.random() < 0.3 else name

    def make_line():
        line_types = rng.choice(
            [field_types] * 8 + [field_types[:-1], field_types + "t", ""]
        )
        return ",".join(map(make_field, line_types))

    files = [
        _make_file_record(
            file_id,
            rng.choice(["", "\ufeff"]) + header,
            [make_line() for _ in range(rng.randrange(25))],
            rng.choice(["\n", "\r\n"]),
        )
        for file_id in range(30)
    ]
    return [
        *files,
        _make_file_record(30, "", []),
        _make_file_record(31, header, [" ", header]),
        files[0] | {"file_id": 32},
    ]


def _make_edge_case_prediction_files(rng):
    folders = ["predictions_lr", "predictions_rf", "predictions_cv", "predictions_old"]
    file_names = ["part.csv"] * 4 + ["_hidden.csv", "part.CSV", "part.csv.tmp"]
    return [
        file
        | {"folder": folders[file["file_id"] % 4], "file_name": rng.choice(file_names)}
        for file in _make_edge_case_files(rng, PREDICTION_HEADER, "nn")
    ]
