"""End-to-end tests for the CLI commands. All records are synthetic."""

import csv
import json

import pytest

from portal_uptake.cli import main
from portal_uptake.jobs.reports import REPORTS
from tests import made_up
from tests.support import sql_rows

HEADER_OVERRIDE_ARG = "--header=patients.portal_status=AppStatus"


@pytest.fixture
def run(spark, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "DurableKey,App Status\n001,Activated\n002,Declined\n001,Declined\n"
    )
    (tmp_path / "later.csv").write_text("DurableKey,PortalStatus\n002,Activated\n")
    (tmp_path / "encounters.csv").write_text(
        "DurableKey,Date\n002,2023-05-01\n002,2023-06-01\n"
    )
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def column(output_dir, column_name):
    values = []
    for part_file in sorted(output_dir.glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            values += [record[column_name] for record in csv.DictReader(csv_file)]
    return values


def test_study(run, tmp_path, capsys, caplog):
    assert run("study @patients.csv @out") == 1
    assert "no column for portal_status" in caplog.text
    assert run("verify @out") == 1
    assert (
        run(
            f"study @patients.csv @out --encounters @encounters.csv --include-encounters {HEADER_OVERRIDE_ARG}"
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out)["duplicates_dropped"] == 1
    assert sorted(column(tmp_path / "out" / "patient_master", "encounter_count")) == [
        "0",
        "2",
    ]
    assert run("verify @out") == 0
    assert [
        output["control_total"] for output in json.loads(capsys.readouterr().out)
    ] == [1, 2, 2, 2, 2]


def test_missing_extract_fails_and_logs_file_name(run, caplog):
    assert run("study @absent.csv @out") == 1
    assert "absent.csv" in caplog.text


def test_audit_writes_results_even_on_failure(run, tmp_path):
    assert run("audit patients @patients.csv @out") == 1
    assert column(tmp_path / "out" / "file_audit", "lacking") == ["portal_status"]
    assert run(f"audit patients @[lp]*.csv @out {HEADER_OVERRIDE_ARG}") == 0
    assert (
        sorted(column(tmp_path / "out" / "file_drift", "records"))
        == ["1"] * 6 + ["3"] * 6
    )


def test_reports_run_on_ingested_extracts(run, tmp_path):
    assert run(f"ingest patients @patients.csv @data {HEADER_OVERRIDE_ARG}") == 0
    assert run("ingest encounters @encounters.csv @data") == 0
    assert [run("ingest-updates 2024-01-08 @later.csv @data") for _ in range(2)] == [
        0,
        1,
    ]
    assert (
        run(
            "report @data @out outreach_list summary_age status_transitions --reporting-day 2023-12-31"
        )
        == 0
    )
    assert column(tmp_path / "out" / "outreach_list", "patient_id") == ["002"]
    assert column(tmp_path / "out" / "summary_age", "activation_rate") == ["0.5"]
    assert column(tmp_path / "out" / "status_transitions", "from_status") == [
        "declined"
    ]


def test_ingested_encounters_match_study_counts_and_preserve_clinic_and_type(
    run, tmp_path
):
    (tmp_path / "encounters2.csv").write_text(
        "DurableKey,EncounterKey,Date,Clinic,Type\n002,7,2024-01-01,North,Lab\n002,,2023-01-01,North,Lab\n"
    )
    assert (
        run(
            f"study @patients.csv @study --encounters @encounters*.csv --include-encounters {HEADER_OVERRIDE_ARG}"
        )
        == 0
    )
    assert (
        run(
            f"load-sites @patients.csv @encounters*.csv @sites --export @master {HEADER_OVERRIDE_ARG}"
        )
        == 0
    )
    assert (
        run(f"ingest patients @patients.csv @data {HEADER_OVERRIDE_ARG}")
        == run("ingest encounters @enc*.csv @data")
        == 0
    )
    assert run("ingest-updates 2024-01-08 @later.csv @data") == 0
    assert (
        run(
            "report @data @out patient_master activation_by_clinic activation_after_visit"
        )
        == 0
    )
    for master_dir in ("study/patient_master", "master", "out/patient_master"):
        assert sorted(column(tmp_path / master_dir, "encounter_count")) == ["0", "3"]
    assert sorted(column(tmp_path / "out" / "activation_by_clinic", "clinic")) == [
        "Missing",
        "North",
    ]
    assert sorted(
        column(tmp_path / "out" / "activation_after_visit", "activation_share")
    ) == ["0.0", "0.5"]


def test_stored_tables_are_updated_and_exported(run, tmp_path, odd_dir):
    common_args = f"--data-dir {odd_dir} --export @out"
    assert (
        run(
            f"merge-updates @patients 0 {odd_dir}/patient_updates.parquet {common_args}"
        )
        == 0
    )
    assert len(column(tmp_path / "out", "patient_id")) == len(
        sql_rows("latest_versions", odd_dir)
    )
    assert (
        run(f"add-encounters @master 0 {odd_dir}/encounters_raw.parquet {common_args}")
        == 0
    )
    counts = sorted(map(int, column(tmp_path / "out", "encounter_count")))
    assert counts == sorted(
        patient.encounter_count for patient in sql_rows("patient_master", odd_dir)
    )


def test_stream_processes_available_data_and_stops(run, tmp_path, odd_dir):
    (tmp_path / "inbox").mkdir()
    row = {
        "source_order": 1,
        "patient_durable_key": "x",
        "encounter_key": "1",
        "encounter_date": "1/3/2024",
    }
    made_up.write_rows(tmp_path / "inbox" / "1.parquet", "encounters_raw", [row])
    assert (
        run(
            f"stream weekly @inbox @store --data-dir {odd_dir} --date-format M/d/yyyy --export @out"
        )
        == 0
    )
    assert column(tmp_path / "out", "week_start") == ["2024-01-01"]


def test_list_reports_prints_every_report_with_description(capsys):
    assert main(["list-reports"]) == 0
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _ in entries] == list(REPORTS)


@pytest.mark.parametrize(
    "command",
    [
        "report a b no_such_report",
        "study a b --header status=x",
        "stream weekly a b",
        "--conf x verify a",
    ],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        main(command.split())
