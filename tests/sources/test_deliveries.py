"""Tests for reading and auditing CSV deliveries. All records are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from portal_uptake.functions.dates import DATE_FORMATS
from portal_uptake.plans.label_quality import compute_source_drift
from portal_uptake.sources.deliveries import (
    HEAD_RECORDS,
    Delivery,
    DeliveryTotals,
    UnclosedQuoteError,
    detect_extract_date_formats,
    parse_encounter_dates_per_file,
)
from portal_uptake.sources.layouts import ENCOUNTERS, PATIENTS, MissingColumnError
from tests.support import assert_same_rows, stages_of

FILE_NAME = "substring_index(file, '/', -1)"


def make_delivery(spark, input_dir, layout, **files):
    for name, text in files.items():
        (input_dir / name).write_bytes(text.encode())
    return Delivery.open(spark, input_dir, layout)


@pytest.fixture(scope="module")
def patients(spark, tmp_path_factory):
    return make_delivery(
        spark,
        tmp_path_factory.mktemp("patients"),
        PATIENTS,
        site10='\ufeff"Portal.Status",DURABLE_KEY\r\nActivated,003\r\n\r\n"NA","0,4"\r\n',
        site9='DurableKey,PortalStatus,OmbRace,,OMB Race\n001, NA ,old,,"a ""b"""\n002\n001,x,y,z,White,surplus\n',
        site11="OmbRace\nWhite\n",
        site12="",
    )


def test_reads_files_in_natural_order_with_per_file_headers(patients):
    df = patients.rows().orderBy("source_order")
    assert df.select(
        "file_no", "record_no", "patient_id", "portal_status", "omb_race"
    ).collect() == [
        (1, 1, "001", " NA ", 'a "b"'),
        (1, 2, "002", None, None),
        (1, 3, "001", "x", "White"),
        (2, 1, "003", "Activated", None),
        (2, 2, "0,4", None, None),
    ]


def test_audit_includes_rejected_and_empty_files(patients):
    audit_df = (
        patients.audit()
        .withColumn("file", expr(FILE_NAME))
        .drop("extract_name", "broken_quoting")
    )
    assert_same_rows(
        audit_df.collect(),
        [
            ("site9", 5, 3, 3, 1, 1, None, True),
            ("site10", 2, 2, 2, 0, 0, None, True),
            ("site11", 1, 1, 1, 0, 0, "patient_id,portal_status", False),
            ("site12", 0, 0, 0, 0, 0, "patient_id,portal_status", False),
        ],
    )
    assert patients.totals == DeliveryTotals(
        4, 2, 0, 5, ["patient_id", "portal_status", "omb_race"]
    )


def test_header_matches_reports_selected_header(patients):
    matches_df = patients.header_matches().filter("field = 'omb_race'")
    assert_same_rows(
        matches_df.selectExpr(
            FILE_NAME, "header", "column_no", "file_accepted"
        ).collect(),
        [
            ("site9", "OMB Race", 5, True),
            ("site10", None, None, True),
            ("site11", "OmbRace", 1, False),
            ("site12", None, None, False),
        ],
    )


def test_rejected_files_are_logged_and_fail_validation(patients, caplog):
    patients.log_problems()
    assert (
        "site11" in caplog.text
        and "site12" in caplog.text
        and "site9" not in caplog.text
    )
    with pytest.raises(MissingColumnError, match="site11"):
        patients.require_all_accepted()


def test_header_matching_avoids_scan_and_rejected_files_are_skipped(spark, tmp_path):
    (tmp_path / "refused").write_text("Other\n" + "x\n" * 1000)
    (tmp_path / "accepted").write_text("DurableKey\n" + "1\n" * 9)

    def count_input_records(build_df):
        stages = stages_of(
            spark,
            lambda: build_df(Delivery.open(spark, tmp_path, ENCOUNTERS)).collect(),
        )
        return sum(stage.inputRecords() for stage in stages)

    assert count_input_records(Delivery.header_matches) == 0
    assert 20 <= count_input_records(Delivery.rows) < 30


def test_file_with_unclosed_quote_is_rejected(spark, tmp_path, caplog):
    delivery = make_delivery(
        spark,
        tmp_path,
        ENCOUNTERS,
        sound="DurableKey\n1\n",
        broken='DurableKey\n2\n"3\n4\n',
    )
    assert [row.patient_id for row in delivery.rows().collect()] == ["1"]
    assert delivery.totals == DeliveryTotals(2, 1, 1, 1, ["patient_id"])
    assert delivery.problems().selectExpr(FILE_NAME, "broken_quoting").collect() == [
        ("broken", True)
    ]
    delivery.log_problems()
    assert "broken: it ends inside quotes" in caplog.text
    with pytest.raises(UnclosedQuoteError, match="broken"):
        delivery.require_all_readable()


def test_dropped_column_is_reported_as_drift(patients):
    drift_df = compute_source_drift(patients.rows(), "file_no").filter(
        "field IN ('omb_race', 'birth_year_bin')"
    )
    assert_same_rows(
        drift_df.collect(),
        [
            (1, "omb_race", 3, 2 / 3, 2),
            (2, "omb_race", 2, 2 / 3, 0),
            (1, "birth_year_bin", 3, 0.0, 0),
            (2, "birth_year_bin", 2, 0.0, 0),
        ],
    )


def test_encounter_date_format_and_counting_rule_are_chosen_per_file(
    spark, tmp_path, at_any_size
):
    delivery = make_delivery(
        spark,
        tmp_path,
        ENCOUNTERS,
        a="DurableKey,Date,EncounterKey\n1,junk,k\n1,2024-01-02,\n1,1/3/2024,k\n",
        b="DurableKey,Date\n1,NA\n1,1/4/2024\n1,2024-01-05\n",
        c="DurableKey\n1\n",
    )
    assert_same_rows(
        parse_encounter_dates_per_file(delivery)
        .select("file_no", "enc_date", "counted")
        .collect(),
        [
            (1, None, True),
            (1, datetime(2024, 1, 2), False),
            (1, datetime(2024, 1, 3), True),
            (2, None, True),
            (2, datetime(2024, 1, 4), True),
            (2, None, True),
            (3, None, True),
        ],
    )
    assert detect_extract_date_formats(delivery) == DATE_FORMATS


def test_detects_format_when_first_date_is_beyond_head_records(spark, tmp_path):
    csv_text = (
        "DurableKey,Date\n" + "1,\n" * (HEAD_RECORDS + 5) + "1,20240102\n1,2024-01-03\n"
    )
    delivery = make_delivery(
        spark, tmp_path, ENCOUNTERS, a=csv_text, b="DurableKey,Date\n1,2024-01-04\n"
    )
    assert detect_extract_date_formats(delivery) == ("yyyyMMdd",)
