"""End-to-end study tests, from CSV input to CSV output. All patients and encounters are synthetic."""

import csv
from datetime import datetime

import pytest

from portal_uptake import MissingColumnError, StudyOptions, StudyOutputs, run_study
from portal_uptake.columns import CLEAN_COLUMNS
from portal_uptake.jobs import study
from portal_uptake.jobs.study import StudyReport
from portal_uptake.jobs.study_outputs import IncompleteRunError
from portal_uptake.sources.deliveries import UnclosedQuoteError
from tests.support import assert_same_rows, stages_of

PATIENTS = """\
DurableKey,Portal Status,Patient_Birth_Year_Bin,SmokingStatus,OMB Race,OmbEthnicity,FirstRace,SexAssignedAtBirth,Notes
001,Activated,1980-1989,Never,White,Not Hispanic,White,Female,"a ""quoted"",
unused note"
" 001 ",Inactivated,1950-1959,Former,Asian,Hispanic,Asian,Male,later duplicate
1," ACTIVATED ",1980-1989," former ",Asian,*Unspecified,Asian,Male,
002,Inactivated,1950-1959,Every Day,White,Hispanic,White,Female,
003,Pending,1950-1959,Never Smoker,Unknown,Not Applicable,*Unknown,"  ",
004,activated,1950-1959,Former Smoker,white,Not Hispanic,White,Male,
005,,,,NA,N/A,None,NULL,
006,*Unknown," NA ",Non-smoker,Asian,none,Asian,Female,
,Activated,1980-1989,"Smoker, Current Status Unknown",White,Hispanic,White,Male,first null id
NA,Declined,1950-1959,Never,Asian,Hispanic,Asian,Female,second null id
"""
ENCOUNTERS = """\
PatientDurableKey,EncounterKey,Date
001,E1,2024-01-05
" 001",E2,2024-03-01
001,E2,2024-02-01
1,E3,not a date
002,,2024-04-10
003,E4,2024-02-30
003,E5,2023-12-31
003,E6,06/15/2024
003,E7,
999,E8,2024-05-05
,E9,2024-06-06
"""

GAP, OTHER = "Missing", "Passive / Not Assessed"
EXPECTED_CLEAN_ROWS = [
    (
        "001",
        "Activated",
        "1980-1989",
        "Never",
        "Never",
        "White",
        "Not Hispanic",
        "White",
        "Female",
        1,
    ),
    (
        "1",
        "ACTIVATED",
        "1980-1989",
        "Former",
        "Former",
        "Asian",
        GAP,
        "Asian",
        "Male",
        1,
    ),
    (
        "002",
        "Inactivated",
        "1950-1959",
        "Current",
        "Current",
        "White",
        "Hispanic",
        "White",
        "Female",
        0,
    ),
    ("003", "Pending", "1950-1959", OTHER, OTHER, GAP, GAP, GAP, GAP, 0),
    (
        "004",
        "activated",
        "1950-1959",
        OTHER,
        OTHER,
        "white",
        "Not Hispanic",
        "White",
        "Male",
        1,
    ),
    ("005", GAP, GAP, OTHER, OTHER, GAP, GAP, GAP, GAP, 0),
    ("006", GAP, GAP, "Current", "Current", "Asian", GAP, "Asian", "Female", 0),
    (
        None,
        "Activated",
        "1980-1989",
        "Current",
        "Current",
        "White",
        "Hispanic",
        "White",
        "Male",
        1,
    ),
]
EXPECTED_TOTALS = {
    "001": (3, datetime(2024, 3, 1), "2-3"),
    "1": (1, None, "1"),
    "002": (0, datetime(2024, 4, 10), "0"),
    "003": (4, datetime(2023, 12, 31), "4-10"),
}
EXPECTED_MASTER = [
    (*patient, *EXPECTED_TOTALS.get(patient[0], (0, None, "0")))
    for patient in EXPECTED_CLEAN_ROWS
]
EXPECTED_SUMMARIES = {
    "summary_age": [("1980-1989", 2, 1.0), ("1950-1959", 3, 1 / 3), (GAP, 2, 0.0)],
    "summary_race": [
        ("white", 1, 1.0),
        ("White", 2, 2 / 3),
        ("Asian", 2, 0.5),
        (GAP, 2, 0.0),
    ],
    "summary_smoking": [
        ("Former", 1, 1.0),
        ("Never", 1, 1.0),
        ("Current", 2, 1 / 3),
        (OTHER, 3, 1 / 3),
    ],
}


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def run(spark, tmp_path, output):
    """Return a function that writes each extract's CSV strings to files and runs the study on them."""

    def write_and_run(patients=(PATIENTS,), encounters=(ENCOUNTERS,), **options):
        for extract, texts in {"patients": patients, "encounters": encounters}.items():
            for index, text in enumerate(texts):
                (tmp_path / extract).mkdir(exist_ok=True)
                (tmp_path / extract / f"{index}.csv").write_text(text)
        paths = map(str, (tmp_path / "patients", output, tmp_path / "encounters"))
        return run_study(spark, *paths, StudyOptions(**options))

    return write_and_run


def read_csv_records(directory):
    return [
        record
        for part in directory.glob("*.csv")
        for record in csv.DictReader(part.read_text().splitlines())
    ]


def check_outputs(spark, output, expected_master):
    outputs = StudyOutputs(spark, str(output))
    assert_same_rows(outputs.read("patients_clean").collect(), EXPECTED_CLEAN_ROWS)
    assert_same_rows(outputs.read("patient_master").collect(), expected_master)
    assert_same_rows(
        outputs.summaries().collect(),
        [
            (name, *row, index + 1)
            for name, rows in EXPECTED_SUMMARIES.items()
            for index, row in enumerate(rows)
        ],
    )
    assert all(
        len(list((output / name).glob("*.csv"))) == 1 for name in EXPECTED_SUMMARIES
    )


def test_run_with_encounters(spark, run, output):
    assert run(include_encounters=True).report == StudyReport(
        rows_read={"patients": 10, "encounters": 11},
        files_set_aside={"patients": 0, "encounters": 0},
        patients=8,
        duplicates_dropped=2,
        smoking_groups=["Current", "Former", "Never", OTHER],
        undated_encounters=4,
    )
    check_outputs(spark, output, EXPECTED_MASTER)
    matches = {
        record["field"]: record["header"]
        for record in read_csv_records(output / "_run" / "header_matches")
    }
    assert (matches["portal_status"], matches["enc_date"]) == ("Portal Status", "Date")


@pytest.mark.parametrize(
    "arguments",
    [{}, {"encounters": (), "include_encounters": True}],
    ids=["off", "absent"],
)
def test_master_equals_clean_table_without_encounters(spark, run, output, arguments):
    run(**arguments)
    check_outputs(spark, output, EXPECTED_CLEAN_ROWS)


def test_legacy_nan_only_affects_patients_with_nulls(run):
    changed_rows = [
        (
            "005",
            "nan",
            "nan",
            OTHER,
            OTHER,
            "nan",
            "nan",
            "nan",
            "nan",
            0,
            0,
            None,
            "0",
        ),
        ("nan", *EXPECTED_CLEAN_ROWS[-1][1:], 1, datetime(2024, 6, 6), "1"),
    ]
    expected = [
        patient for patient in EXPECTED_MASTER if patient[0] not in ("005", None)
    ] + changed_rows
    assert_same_rows(
        run(include_encounters=True, legacy_nan=True).master.collect(), expected
    )


def test_encounters_with_only_patient_ids_are_counted_by_row(run):
    master_df = run(
        encounters=["DurableKey\n002\n002\n"], include_encounters=True
    ).master
    assert master_df.columns == [
        *CLEAN_COLUMNS,
        "encounter_count",
        "encounter_count_group",
    ]
    assert master_df.filter("encounter_count > 0").select(
        "patient_id", "encounter_count"
    ).collect() == [("002", 2)]


@pytest.mark.parametrize(
    "extracts",
    [{"patients": ["DurableKey\n001\n"]}, {"encounters": ["Date\n2024-01-01\n"]}],
)
def test_missing_column_fails_before_writing_output(run, output, extracts):
    with pytest.raises(MissingColumnError):
        run(**extracts, include_encounters=True)
    assert not output.exists()


def test_site_files_allow_mixed_headers_and_date_formats_and_quarantine_invalid_files(
    run, output
):
    result = run(
        patients=[
            "portal_status,durable_key\nActivated,002\n",
            "OmbRace\nWhite\n",
            PATIENTS,
        ],
        encounters=[
            ENCOUNTERS,
            "Date\n2024-01-01\n",
            "encounter date,DurableKey\n5/6/2024,002\n2025-01-01,002\n",
        ],
        include_encounters=True,
        site_files=True,
    )
    patient = result.master.filter("patient_id = '002'").first()
    assert patient == (
        "002",
        "Activated",
        GAP,
        OTHER,
        OTHER,
        *[GAP] * 4,
        1,
        2,
        datetime(2024, 5, 6),
        "2-3",
    )
    assert result.report.files_set_aside == {"patients": 1, "encounters": 1}
    report = (
        StudyOutputs(result.master.sparkSession, str(output)).file_report().collect()
    )
    assert [
        (extract, file[-5:], *rest)
        for extract, file, *rest in report
        if file[-5:] != "0.csv"
    ] == [
        ("patients", "1.csv", "refused", None, None, None, None, None),
        ("patients", "2.csv", "ok", 10, None, None, None, None),
        ("encounters", "1.csv", "refused", None, None, None, None, None),
        ("encounters", "2.csv", "date warning", 2, 4, 1, 1, "2025-01-01"),
    ]


def test_warns_about_unparseable_dates(run, caplog):
    run_kwargs = {
        "encounters": ["DurableKey,Date\n001,05-Jan-2024\n001,\n"],
        "include_encounters": True,
    }
    assert run(**run_kwargs).report.undated_encounters == 2
    assert "'05-Jan-2024'" in caplog.text and "--date-format" in caplog.text
    caplog.clear()
    assert (
        run(**run_kwargs, date_formats=["dd-MMM-yyyy"]).report.undated_encounters == 1
    )
    assert "--date-format" not in caplog.text


def test_unclosed_quote_fails_run_or_quarantines_file(run, output):
    patients = [PATIENTS, 'DurableKey,PortalStatus\n8,Activated\n9,"never closed\n']
    with pytest.raises(UnclosedQuoteError):
        run(patients)
    assert not output.exists()
    assert run(patients, site_files=True).report.patients == 8


def test_explicit_file_with_missing_column_fails_before_reading_records(
    spark, tmp_path, output
):
    (tmp_path / "patients.csv").write_text(PATIENTS)
    (tmp_path / "encounters.csv").write_text("Date\n2024-01-01\n")
    paths = map(str, (tmp_path / "patients.csv", output, tmp_path / "encounters.csv"))

    def assert_run_fails():
        with pytest.raises(MissingColumnError):
            run_study(
                spark, *paths, StudyOptions(include_encounters=True, site_files=True)
            )

    assert not stages_of(spark, assert_run_fails) and not output.exists()


def test_each_extract_is_read_twice(spark, run):
    patients = "DurableKey,PortalStatus\n" + "1,Activated\n" * 1000
    encounters = "DurableKey,Date\n" + "1,2024-01-02\n" * 10_000
    stages = stages_of(
        spark, lambda: run([patients], [encounters], include_encounters=True)
    )
    assert sum(stage.inputRecords() for stage in stages) // 1000 == 22


def test_empty_extracts_produce_empty_outputs(spark, run, output):
    run(
        patients=["DurableKey,PortalStatus\n"],
        encounters=["DurableKey,Date\n"],
        include_encounters=True,
    )
    column_counts = {"patients_clean": 10, "patient_master": 13} | dict.fromkeys(
        EXPECTED_SUMMARIES, 3
    )
    totals_df = StudyOutputs(spark, str(output)).control_totals()
    assert_same_rows(
        totals_df.collect(),
        [(name, 0, count, 0) for name, count in column_counts.items()],
    )


def test_interrupted_run_is_detected_as_incomplete_and_can_be_rerun(
    spark, run, output, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    run(patients=["DurableKey,PortalStatus\nof an older run,Activated\n"])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_summary", interrupt)
        run(include_encounters=True)
    (output / "patient_master" / "part-99999-cut-off.csv").write_text("patient_id,port")
    with pytest.raises(IncompleteRunError):
        StudyOutputs(spark, str(output))

    run(include_encounters=True)
    check_outputs(spark, output, EXPECTED_MASTER)
    assert_same_rows(
        StudyOutputs(spark, str(output)).control_totals().collect(),
        [("patients_clean", 8, 10, 4), ("patient_master", 8, 13, 8)]
        + [(name, len(rows), 3, 7) for name, rows in EXPECTED_SUMMARIES.items()],
    )
