"""Test the master table on synthetic extracts with missing optional columns or varying first-row date formats."""

from datetime import datetime

import pytest

from portal_uptake import (
    ENCOUNTERS,
    PATIENTS,
    build_master,
    clean_encounters,
    clean_patients,
    conform,
)
from portal_uptake.columns import CLEAN_COLUMNS
from portal_uptake.jobs.reports import REPORTS
from portal_uptake.sources.csv_outputs import read_csv_output
from portal_uptake.sources.layouts import MissingColumnError
from tests.support import assert_same_rows

NOT_ASSESSED = "Passive / Not Assessed"


@pytest.fixture
def raw_patients(spark):
    return spark.createDataFrame(
        [(1, "001", "NA")], ["source_order", "DurableKey", "PortalStatus"]
    )


@pytest.fixture
def raw_encounters(spark):
    rows = [
        (3, "001", "E1", "2024-01-05"),
        (4, " 001", None, "2024-03-01"),
        (5, "001", "E1", "6/15/2024"),
    ]
    return spark.createDataFrame(
        rows, ["source_order", "PatientDurableKey", "EncounterKey", "Date"]
    )


def added_columns(raw_patients, raw_encounters):
    patients = clean_patients(conform(raw_patients, PATIENTS))
    master = build_master(
        patients, clean_encounters(conform(raw_encounters, ENCOUNTERS))
    )
    return master.drop(*CLEAN_COLUMNS).first().asDict()


@pytest.mark.parametrize(("legacy_nan", "status"), [(False, "Missing"), (True, "nan")])
def test_missing_patient_columns_use_defaults(raw_patients, legacy_nan, status):
    patient = clean_patients(
        conform(raw_patients, PATIENTS), legacy_nan=legacy_nan
    ).first()
    assert patient == (
        "001",
        status,
        "Missing",
        NOT_ASSESSED,
        NOT_ASSESSED,
        *["Missing"] * 4,
        0,
    )


def test_counts_all_rows_when_encounter_key_column_is_missing(
    raw_patients, raw_encounters
):
    assert (
        added_columns(raw_patients, raw_encounters.drop("EncounterKey"))[
            "encounter_count"
        ]
        == 3
    )


def test_omits_last_encounter_date_when_date_column_is_missing(
    raw_patients, raw_encounters
):
    actual = added_columns(raw_patients, raw_encounters.drop("Date"))
    assert actual == {"encounter_count": 2, "encounter_count_group": "2-3"}


@pytest.mark.parametrize(
    ("first_date", "latest"),
    [
        ("N/A", datetime(2024, 3, 1)),
        ("1/1/2020", datetime(2024, 6, 15)),
        ("2020-02-30", datetime(2024, 6, 15)),
        ("20200101", None),
    ],
)
def test_infers_format_from_first_date_even_with_null_id(
    spark, raw_patients, raw_encounters, first_date, latest
):
    first_row = spark.createDataFrame(
        [(0, None, None, first_date)], raw_encounters.schema
    )
    assert (
        added_columns(raw_patients, raw_encounters.union(first_row))[
            "last_encounter_date"
        ]
        == latest
    )


@pytest.mark.parametrize("name", ["patients_clean", "patient_master", "summary_race"])
def test_study_tables_are_also_written_as_csv(spark, odd_dir, tmp_path, name):
    table = REPORTS[name](spark, odd_dir, str(tmp_path)).drop("position")
    written = read_csv_output(spark, str(tmp_path / name), table.schema)
    assert_same_rows(written.collect(), table.replace("", None).collect())


def test_encounters_without_patient_id_column_fail_before_writing(
    spark, raw_patients, raw_encounters, tmp_path
):
    raw_patients.write.parquet(str(tmp_path / "patients_raw.parquet"))
    raw_encounters.drop("PatientDurableKey").write.parquet(
        str(tmp_path / "encounters_raw.parquet")
    )
    with pytest.raises(MissingColumnError):
        REPORTS["patient_master"](spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
