"""Small raw tables for tests. All ids, labels and dates are synthetic, and many are deliberately malformed."""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

SKEWED_ID = "0000000100"

_EDGE_CASE_IDS = [
    None,
    "NA",
    "",
    " ",
    "\u00a0",
    "unknown",
    " nan",
    "7",
    "7.0",
    "k007",
    "K007",
    "000",
    "0.0",
    "\u200b007",
]
_MISSING_VALUES = [None, "", "NULL", " NA ", "*Unspecified", "\t", "NAN", "missing"]
_LABELS = {
    "portal_status": ["Activated"] * 6
    + [" ACTIVATED\u3000", "Inactivated", "Pending", "Activated by Proxy"],
    "patient_birth_year_bin": [
        "1940-1949",
        "1960-1969",
        "1980-1989",
        "1980-1989",
        "1980 - 1989",
        "2000+",
    ],
    "smoking_status": [
        "Never",
        " former",
        "Every Day",
        "Non-smoker",
        "Never Smoker",
        "passive smoker",
        "some\ndays",
    ],
    "omb_race": [
        "White",
        "White",
        "white",
        "Asian",
        "Métis",
        "Me\u0301tis",
        'Other, "mixed"',
        "\U00020000",
    ],
    "omb_ethnicity": [
        "Not Hispanic",
        "Not Hispanic",
        "Not  Hispanic",
        "Hispanic",
        "a\\b",
        "two\r\nlines",
    ],
    "first_race": ["White", "WHITE", "Korean", "Asian", "\uff21", "White\u200b"],
    "sex_assigned_at_birth": ["Female", "Female", "Male", "Male", "male", "X"],
}
_EDGE_CASE_DATES = [
    None,
    "N/A",
    "soon",
    "2023-02-30",
    " 2023-02-03",
    "2024-3-10 2:30:00",
    "2024-03-10T02:30:00.25",
    "6/15/2024",
    "6/15/2024 9:05",
    "2024/06/15",
    "20240615",
    "1900-01-01",
    "2099-12-31",
    "2024-12-31",
    "2022-1-1",
    "2021-02-01",
]
_RULES = [
    (5, "smoking_status", "contains", "SMOKER", ["never", None], "Smoker"),
    (2, "smoking_status", "equals", "never", None, "Never smoked"),
    (9, "smoking_status", "contains", "", [], "Anything else"),
    (1, "smoking_status", "contains", None, None, "No phrase"),
    (3, "omb_race", "equals", "white", [""], "Always blocked"),
    (4, "omb_race", "contains", "i", None, None),
    (6, "omb_race", "equals", "white", None, "Asian"),
    (7, "omb_race", "equals", "asian", None, "Not recoded twice"),
    (8, "omb_race", "pattern", "w", None, "Unknown kind"),
    (10, "patient_id", "contains", "0", None, "Not a category"),
    (11, "omb_ethnicity", "contains", "\\", None, "Backslash"),
]


def _text(*names):
    return [(name, pa.string()) for name in names]


_SOURCE_ORDER_FIELD = ("source_order", pa.int64())
_PATIENT_FIELDS = [_SOURCE_ORDER_FIELD, *_text("durable_key", *_LABELS, "notes")]
SCHEMAS = {
    "patients_raw": pa.schema(_PATIENT_FIELDS),
    "patient_updates": pa.schema(
        [*_PATIENT_FIELDS, ("extracted_at", pa.timestamp("us"))]
    ),
    "encounters_raw": pa.schema(
        [
            _SOURCE_ORDER_FIELD,
            *_text(
                "patient_durable_key",
                "encounter_key",
                "encounter_date",
                "encounter_type",
                "clinic",
                "notes",
            ),
            ("received_at", pa.timestamp("us")),
        ]
    ),
    "recode_rules": pa.schema(
        [
            ("rule_id", pa.int64()),
            *_text("field_name", "match_kind", "phrase"),
            ("blockers", pa.list_(pa.string())),
            *_text("new_label"),
        ]
    ),
}


def write_rows(path, table_name, rows):
    """Write dict rows to a single Parquet file using the raw table's schema. Missing columns are null."""
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_tables(data_dir, **rows_by_table):
    """Write all raw tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def make_edge_case_tables():
    """Generate tables with missing values, duplicates, conflicts and one skewed id covering a third of the rows."""
    rng = random.Random(7)

    def make_patient_id(n_patients):
        regular_id = f"{rng.randrange(n_patients):03d}"
        return rng.choices(
            [SKEWED_ID, regular_id, f" {regular_id}\t", rng.choice(_EDGE_CASE_IDS)],
            [34, 50, 8, 8],
        )[0]

    def make_patient(n_patients):
        labels = {
            name: rng.choice(_MISSING_VALUES if rng.random() < 0.15 else values)
            for name, values in _LABELS.items()
        }
        return {
            "durable_key": make_patient_id(n_patients),
            **labels,
            "notes": rng.choice([None, 'a "note",\n\nover lines\\']),
        }

    def make_update():
        week = datetime(2021, 12, 20) + timedelta(
            weeks=rng.choice([*range(20), *range(40, 170)])
        )
        extracted_at = rng.choices(
            [week, week + timedelta(microseconds=1), None], [90, 5, 5]
        )[0]
        return {**make_patient(n_patients=450), "extracted_at": extracted_at}

    def make_encounter():
        day = date(2020, 11, 1) + timedelta(days=rng.randrange(1600))
        received_at = datetime(day.year, day.month, day.day, 23) + timedelta(
            days=rng.choice([0, 0, 30, 31])
        )
        return {
            "patient_durable_key": make_patient_id(n_patients=440),
            "encounter_key": rng.choices(
                [str(rng.randrange(4000)), rng.choice([None, "null", " ", "1 "])],
                [9, 1],
            )[0],
            "encounter_date": rng.choices(
                [day.isoformat(), rng.choice(_EDGE_CASE_DATES)], [4, 1]
            )[0],
            "encounter_type": rng.choice(
                ["Office Visit", "Lab", " Lab", "*Unspecified", "#N/A", None]
            ),
            "clinic": rng.choice(
                ["North", "North ", "South", "East", "Unknown", "NaN", None]
            ),
            "received_at": rng.choices([received_at, None], [19, 1])[0],
        }

    def number_and_shuffle(rows):
        """Assign non-contiguous ``source_order`` values, both negative and positive, then shuffle the rows."""
        numbered_rows = [
            {**row, "source_order": (i - 9) * (2**33 + 1)} for i, row in enumerate(rows)
        ]
        return rng.sample(numbered_rows, len(numbered_rows))

    initial_encounters = [{"encounter_date": "NA"}, {"encounter_date": "2022-05-05"}]
    return {
        "patients_raw": number_and_shuffle(
            make_patient(n_patients=400) for _ in range(900)
        ),
        "patient_updates": number_and_shuffle(make_update() for _ in range(900)),
        "encounters_raw": number_and_shuffle(
            initial_encounters + [make_encounter() for _ in range(1800)]
        ),
        "recode_rules": [
            dict(zip(SCHEMAS["recode_rules"].names, rule)) for rule in _RULES
        ],
    }


def split_into_batches(rows, n_batches=3):
    """Sort rows by ``source_order`` and split them into consecutive batches."""
    sorted_rows = sorted(rows, key=lambda row: row["source_order"])
    return [
        sorted_rows[len(rows) * i // n_batches : len(rows) * (i + 1) // n_batches]
        for i in range(n_batches)
    ]
