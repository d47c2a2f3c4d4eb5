"""End-to-end study pipeline: read CSV extracts and write two patient tables and three summaries."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from portal_uptake.columns import CLEAN_COLUMNS
from portal_uptake.functions.categories import SMOKING_RULES, RecodeRule
from portal_uptake.jobs.file_report import (
    FILE_REPORT,
    FILE_REPORT_SCHEMA,
    DateParseStats,
    FileOutcome,
    build_file_outcomes,
)
from portal_uptake.plans.encounters import clean_encounters, aggregate_delivery
from portal_uptake.plans.master import join_encounter_totals, with_count_group
from portal_uptake.plans.patients import clean_patients
from portal_uptake.plans.summaries import (
    STUDY_SUMMARIES,
    compute_group_rates,
    select_dimension_summary,
    write_summary,
)
from portal_uptake.session import create_local_dataframe, materialize, run_concurrently
from portal_uptake.sources import files
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.deliveries import (
    Delivery,
    detect_date_format_per_file,
    detect_extract_date_formats,
    read_delivery_encounters,
    parse_encounter_dates_per_file,
)
from portal_uptake.sources.layouts import ENCOUNTERS, PATIENTS, Layout

log = logging.getLogger(__name__)

STATUS_FILE = "_run/status.json"


@dataclass(frozen=True)
class StudyOptions:
    """Input handling options for a study run.

    include_encounters: add encounter totals to the master, if the encounter extract exists.
    site_files: treat the inputs as multi-site deliveries. Files with a missing required column or an unterminated quote
        are rejected without failing the run, date formats are detected per file, and the date column is always kept.
    date_formats: parse dates with these formats instead of detecting one.
    max_misfit_share: warn when the fraction of records with unparseable dates in an encounter file exceeds this value.
    legacy_nan: represent nulls as ``nan``, as older installations did.
    """

    include_encounters: bool = False
    site_files: bool = False
    date_formats: Sequence[str] | None = None
    max_misfit_share: float = 0.05
    legacy_nan: bool = False
    smoking_rules: Sequence[RecodeRule] = SMOKING_RULES
    patient_layout: Layout = PATIENTS
    encounter_layout: Layout = ENCOUNTERS


@dataclass(frozen=True)
class StudyReport:
    """Input and output metrics for a run. Both dictionaries are keyed by extract name."""

    rows_read: dict[str, int]
    files_set_aside: dict[str, int]
    patients: int
    duplicates_dropped: int
    smoking_groups: list[str]
    undated_encounters: int


@dataclass(frozen=True)
class StudyRun:
    """The report and materialized master of a completed run, for reuse in the same Spark session."""

    report: StudyReport
    master: DataFrame


def run_study(
    spark: SparkSession,
    patients_path: str,
    output_dir: str,
    encounters_path: str | None = None,
    options: StudyOptions = StudyOptions(),
) -> StudyRun:
    """Write ``patients_clean``, ``patient_master`` and the three summaries as CSV under ``output_dir``.

    All headers are validated before any record is read, and all tables are computed before anything is written. Each
    extract is scanned twice: to locate its records, then to parse them. Every run overwrites all outputs, so an
    interrupted run is safe to rerun. The ``_run`` subdirectory holds the header matches, the per-file outcomes and a
    status file, which is marked ``complete`` and updated with the report as the final step.
    """
    extracts = [(patients_path, options.patient_layout)]
    if (
        options.include_encounters
        and encounters_path
        and files.glob_exists(spark, encounters_path)
    ):
        extracts.append((encounters_path, options.encounter_layout))
    elif options.include_encounters:
        log.warning(
            "No encounter extract at %s; the master is built from patients only",
            encounters_path,
        )
    deliveries = _open_deliveries(spark, extracts, options.site_files)

    patients, *encounters = deliveries
    master = clean_patients(
        patients.rows(),
        legacy_nan=options.legacy_nan,
        smoking_rules=options.smoking_rules,
    )
    outcomes = list(build_file_outcomes(patients, None, options.max_misfit_share))
    for delivery in encounters:
        totals, date_stats = _aggregate_encounters(delivery, options)
        master = with_count_group(join_encounter_totals(master, totals))
        outcomes += build_file_outcomes(delivery, date_stats, options.max_misfit_share)
    master = materialize(master)
    summarize = partial(
        materialize, compute_group_rates(master, list(STUDY_SUMMARIES.values()))
    )
    rates, report = run_concurrently(
        spark, [summarize, partial(_build_report, deliveries, outcomes, master)]
    )

    _write_status(spark, output_dir, {"state": "writing"})
    _write_outputs(output_dir, master, rates, deliveries, outcomes)
    _write_status(
        spark,
        output_dir,
        {"state": "complete", "master_columns": master.columns, **asdict(report)},
    )
    log.info("Study written to %s: %s", output_dir, report)
    return StudyRun(report, master)


def _open_deliveries(
    spark: SparkSession, extracts: Sequence[tuple[str, Layout]], site_files: bool
) -> list[Delivery]:
    """Open all extracts, validating every header before scanning any records."""
    deliveries = [Delivery.open(spark, path, layout) for path, layout in extracts]
    # Always validate a single-file input strictly: skipping it would let the run complete with no data.
    strict = [
        d
        for d, (path, _) in zip(deliveries, extracts)
        if not site_files or files.is_file(spark, path)
    ]
    for delivery in strict:
        delivery.require_all_accepted()
    run_concurrently(
        spark,
        (d.require_all_readable if d in strict else d.log_problems for d in deliveries),
    )
    return deliveries


def _aggregate_encounters(
    delivery: Delivery, options: StudyOptions
) -> tuple[DataFrame, DateParseStats]:
    if options.site_files and not options.date_formats:
        formats, format_by_file = None, detect_date_format_per_file(delivery)
        df = parse_encounter_dates_per_file(delivery, format_by_file)
    else:
        formats = options.date_formats or detect_extract_date_formats(delivery)
        format_by_file = {
            file.file_no: formats[0] for file in delivery.accepted if len(formats) == 1
        }
        df = read_delivery_encounters(delivery)
    totals, undated = aggregate_delivery(
        clean_encounters(df, date_formats=formats, legacy_nan=options.legacy_nan)
    )
    if not options.site_files and "enc_date" not in delivery.supplied_fields:
        totals = totals.drop("last_encounter_date")
    return totals, DateParseStats(
        format_by_file, {row.file_no: row[1:] for row in undated.collect()}
    )


def _build_report(
    deliveries: Sequence[Delivery], outcomes: Sequence[FileOutcome], master: DataFrame
) -> StudyReport:
    # Safe to collect: at most one row per smoking rule label.
    smoking_counts = dict(master.groupBy("smoking_group").count().collect())
    patient_count = sum(smoking_counts.values())
    return StudyReport(
        rows_read={
            delivery.layout.name: delivery.totals.records for delivery in deliveries
        },
        files_set_aside={
            delivery.layout.name: delivery.totals.files_set_aside
            for delivery in deliveries
        },
        patients=patient_count,
        duplicates_dropped=deliveries[0].totals.records - patient_count,
        smoking_groups=sorted(smoking_counts),
        undated_encounters=sum(outcome.undated_rows or 0 for outcome in outcomes),
    )


def _write_outputs(
    output_dir: str,
    master: DataFrame,
    rates: DataFrame,
    deliveries: Sequence[Delivery],
    outcomes: Sequence[FileOutcome],
) -> None:
    tables = {
        "patients_clean": master.select(*CLEAN_COLUMNS),
        "patient_master": master,
        "_run/header_matches": _union_all(
            [delivery.header_matches() for delivery in deliveries]
        ).coalesce(1),
        FILE_REPORT: create_local_dataframe(
            master.sparkSession, outcomes, FILE_REPORT_SCHEMA
        ).coalesce(1),
    }
    writes = [
        partial(write_table, df, f"{output_dir}/{name}") for name, df in tables.items()
    ]
    writes += [
        partial(
            write_summary,
            select_dimension_summary(rates, dimension),
            dimension,
            f"{output_dir}/{name}",
        )
        for name, dimension in STUDY_SUMMARIES.items()
    ]
    run_concurrently(master.sparkSession, writes)


def _write_status(
    spark: SparkSession, output_dir: str, status: dict[str, object]
) -> None:
    files.write_text(spark, f"{output_dir}/{STATUS_FILE}", json.dumps(status, indent=2))


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
