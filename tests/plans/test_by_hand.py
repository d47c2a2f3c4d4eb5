"""Test reports on six synthetic patients against hand-calculated results."""

from datetime import date, datetime
from math import sqrt

import pytest

from portal_uptake.jobs.reports import REPORTS
from tests import made_up
from tests.support import assert_same_rows

PATIENT_COLUMNS = (
    "durable_key",
    "portal_status",
    "patient_birth_year_bin",
    "omb_race",
    "extracted_at",
)
PATIENTS = [
    ("01", "Activated", "old", "White"),
    ("02", "Activated", "old", "White"),
    ("03", "Pending", "old", "Asian"),
    ("04", "Activated", "young", "Asian"),
    ("05", "Pending", "young", "White"),
    (None, "Pending", "young", "white"),
    (" 01 ", "Pending", "young", "Only in a duplicate"),
]
UPDATES = [
    ("03", "Activated", "old", "Asian", datetime(2024, 2, 10)),
    ("02", "Inactivated", "old", "White", datetime(2024, 2, 15)),
    ("03", "Inactivated", "old", "Asian", datetime(2024, 3, 11)),
]
VISIT_COLUMNS = (
    "patient_durable_key",
    "encounter_key",
    "encounter_date",
    "encounter_type",
    "clinic",
    "received_at",
)
VISITS = [
    ("01", "a", "2024-01-01", "Lab", "North", datetime(2024, 1, 2)),
    ("01", "a", "2024-01-01", "Lab", "North", datetime(2024, 3, 1)),
    ("01", "b", "2024-01-11", "Lab", "North", datetime(2024, 1, 12)),
    ("01", None, "2024-03-01", "Visit", "South", datetime(2024, 3, 1)),
    ("03", "c", "2024-01-20", "Visit", "South", datetime(2024, 1, 21)),
    ("3", "d", "2/1/2024", "Visit", "South", datetime(2024, 3, 2)),
    ("05", "e", "2024-01-20", "Lab", "North", datetime(2024, 1, 21)),
    ("NA", "f"),
]

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
RACE, AGE = "omb_race", "birth_year_bin"
Z2 = 1.96**2
HALF_WIDTH = 1.96 * sqrt(1 / 8 + Z2 / 16) / (1 + Z2 / 2)

# Report name -> (filter predicate, expected rows).
EXPECTED = {
    "row_audit": (
        "true",
        [("patients", 7, 8, 6, 1, 6, 1), ("encounters", 8, 3, 5, 1, 8, 0)],
    ),
    "missing_value_profile": (
        "column_name LIKE '%durable_key'",
        [
            ("patients_raw", "durable_key", 1, 0, 0, 0, 6, 1, 5),
            ("encounters_raw", "patient_durable_key", 0, 1, 0, 0, 7, 0, 4),
        ],
    ),
    "distinct_categories": (
        f"field = '{RACE}'",
        [(RACE, "Asian", 2, 1), (RACE, "White", 3, 2), (RACE, "white", 1, 3)],
    ),
    "harmonized_summaries": (
        f"dimension = '{RACE}'",
        [(RACE, "Asian", 1, 2, 0.5), (RACE, "White", 2, 4, 0.5)],
    ),
    "engagement_extremes": (
        f"dimension = '{RACE}'",
        [(0, RACE, "highest", "White", 3, 2 / 3), (0, RACE, "lowest", "white", 0, 0.0)],
    ),
    "activation_gaps": (
        "label IN ('Asian', 'white')",
        [
            (
                RACE,
                "Asian",
                2,
                0.5,
                0.5 - HALF_WIDTH,
                0.5 + HALF_WIDTH,
                "White",
                -1 / 6,
                0.75,
            ),
            (RACE, "white", 1, 0.0, 0.0, Z2 / (1 + Z2), "White", -2 / 3, 0.0),
        ],
    ),
    "activation_association": (
        f"dimension = '{AGE}'",
        [(AGE, 6, 2, 1, 2 / 3, 1 / 3, 4)],
    ),
    "age_standardized_activation": (
        "lower(label) = 'white'",
        [
            (RACE, "White", 3, 2 / 3, 0.5, 1.0, 5 / 3, 1.2),
            (RACE, "white", 1, 0.0, 0.0, 0.5, 1 / 3, 0.0),
        ],
    ),
    "stratified_activation_odds": (
        f"dimension = '{RACE}'",
        [
            (RACE, "White", 3, 0, 4.0, None),
            (RACE, "Asian", 2, 1, 1.0, None),
            (RACE, "white", 1, 1, 0.0, 0.0),
        ],
    ),
    "cohort_balance_table": (
        "label = 'old'",
        [(AGE, "old", 2, 1, 2 / 3, 1 / 3, sqrt(0.5))],
    ),
    "lowest_activation_segments": (
        "coalesce(omb_ethnicity, smoking_group, sex_assigned_at_birth) IS NULL",
        [
            (*labels, None, None, None, 1, 0, 0.0, 0.5, 1)
            for labels in [("old", "Asian"), ("young", "White"), ("young", "white")]
        ],
    ),
    "activation_trend": (
        "label = 'old'",
        [
            (FEBRUARY, AGE, "old", 3, 2, 2 / 3, 1, 1),
            (MARCH, AGE, "old", 3, 1, 1 / 3, 0, 1),
        ],
    ),
    "status_transitions": (
        "true",
        [
            ("pending", "activated", 1, 1, None),
            ("activated", "inactivated", 2, 2, 30.0),
        ],
    ),
    "active_panel_activation": (
        "report_month <= '2024-03-01' AND birth_year_bin = 'old'",
        [
            (JANUARY, "old", 2, 2, 1, 0.5),
            (FEBRUARY, "old", 2, 0, 1, 0.5),
            (MARCH, "old", 2, 1, 1, 0.5),
        ],
    ),
    "follow_up_gaps": ("true", [("old", 1, 1, 2, 30.0, 10, 0.5)]),
    "orphan_encounters": ("true", [("3", 1, 1, None, 1, "03")]),
    "encounter_reconciliation": (
        "true",
        [
            (JANUARY, 4, 0, 0, 0, 4, 0, 0),
            (MARCH, 3, 0, 1, 1, 1, 1, 1),
            (None, 1, 1, 0, 0, 0, 1, 0),
        ],
    ),
    "repaired_encounter_totals": (
        "true",
        [
            ("01", 3, 2, datetime(2024, 3, 1), datetime(2024, 3, 1)),
            ("03", 1, 2, datetime(2024, 1, 20), datetime(2024, 2, 1)),
        ],
    ),
    "activation_by_clinic": (
        "true",
        [
            ("North", 2, 1, 0.5, 1.0, 0.0, "as expected"),
            ("South", 1, 0, 0.0, 2 / 3, -sqrt(2), "as expected"),
            ("Missing", 3, 2, 2 / 3, 4 / 3, sqrt(2 / 3), "as expected"),
        ],
    ),
    "activation_after_visit": ("true", [("Visit", 1, 1, 1.0), ("Lab", 1, 0, 0.0)]),
}


@pytest.fixture(scope="module")
def six_patients(tmp_path_factory):
    def make_records(columns, rows):
        return [
            dict(zip(columns, row), source_order=index)
            for index, row in enumerate(rows)
        ]

    return made_up.write_tables(
        tmp_path_factory.mktemp("by-hand"),
        patients_raw=make_records(PATIENT_COLUMNS, PATIENTS),
        patient_updates=make_records(PATIENT_COLUMNS, UPDATES),
        encounters_raw=make_records(VISIT_COLUMNS, VISITS),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, six_patients, name):
    predicate, expected_rows = EXPECTED[name]
    assert_same_rows(
        REPORTS[name](spark, six_patients).filter(predicate).collect(), expected_rows
    )


def test_missing_value_profile_is_all_zeros_for_empty_tables(spark, empty_dir):
    profile = REPORTS["missing_value_profile"](spark, empty_dir).collect()
    assert (
        len({row[:2] for row in profile}) == 11
        and [row[2:] for row in profile] == [(0,) * 7] * 11
    )
