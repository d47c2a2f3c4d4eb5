from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from portal_uptake.sources.layouts import (
    ENCOUNTERS,
    PATIENTS,
    MissingColumnError,
    conform,
    match_columns,
)

PATIENT_ID = PATIENTS.fields[0]
ENCOUNTER_PATIENT_ID = ENCOUNTERS.fields[0]


@pytest.mark.parametrize(
    ("field", "headers", "position"),
    [
        (PATIENT_ID, ["x", " DURABLE.key "], 1),
        (PATIENT_ID, ["DurableKey", "PatientDurableKey"], 0),
        (ENCOUNTER_PATIENT_ID, ["PatientDurableKey", "DurableKey"], 0),
        (PATIENT_ID, ["DurableKey", "durable_key"], 1),
        (PATIENT_ID, ["DurableKey", "DurableKey"], 0),
        (PATIENT_ID, ["DurableKey", "durable_key", "DurableKey"], 1),
        (PATIENT_ID, ["", "DurableKey2"], None),
    ],
)
def test_matching_prefers_highest_priority_alias_then_last_distinct_header(
    field, headers, position
):
    assert field.position_in(headers) == position


def test_conform_handles_ambiguous_column_names(spark):
    raw_df = spark.createDataFrame(
        [(1, 7, "a", "NA", "x")],
        ["source_order", "Durable.Key", "OMB race", "omb RACE", "`"],
    )
    conformed_df = conform(raw_df.withColumn("Portal Status", lit(" NA")), PATIENTS)
    assert conformed_df.first().asDict() == {
        "source_order": 1,
        "patient_id": "7",
        "portal_status": " NA",
        "omb_race": None,
    }


def test_conform_does_not_cast_dates_to_strings(spark):
    raw_df = spark.createDataFrame([("7", date(2024, 3, 10))], ["DurableKey", "Date"])
    assert conform(raw_df, ENCOUNTERS, keep=()).first().enc_date == datetime(
        2024, 3, 10
    )


def test_error_lists_missing_required_columns():
    with pytest.raises(MissingColumnError, match="patient_id .*portal_status"):
        match_columns(["OmbRace"], PATIENTS)


def test_conform_raises_on_missing_source_order(spark):
    with pytest.raises(MissingColumnError, match="source_order"):
        conform(spark.createDataFrame([("7",)], ["DurableKey"]), ENCOUNTERS)


def test_custom_aliases_take_precedence():
    layout = PATIENTS.with_aliases({"portal_status": ["App Status"]})
    assert match_columns(["app_status", "PortalStatus", "DurableKey"], layout) == {
        "patient_id": 2,
        "portal_status": 0,
    }
    with pytest.raises(ValueError, match="no field named status"):
        PATIENTS.with_aliases({"status": ["App Status"]})
