"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import SparkSession

from portal_uptake.functions.dates import ISO_DATE
from portal_uptake.jobs import reports
from portal_uptake.jobs.audit import audit_delivery
from portal_uptake.jobs.ingest import ingest_encounters, ingest_patients, ingest_updates
from portal_uptake.jobs.master_store import MasterStore
from portal_uptake.jobs.patient_store import PatientStore
from portal_uptake.jobs.site_tables import SiteTables
from portal_uptake.jobs.study import StudyOptions, run_study
from portal_uptake.jobs.study_outputs import IncompleteRunError, StudyOutputs
from portal_uptake.plans.patients import load_patients
from portal_uptake.plans.periods import FIRST_DAY, REPORTING_DAY
from portal_uptake.session import build_session
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.deliveries import UnclosedQuoteError
from portal_uptake.sources.layouts import (
    ENCOUNTERS,
    PATIENTS,
    VISITS,
    Layout,
    MissingColumnError,
    conform,
)
from portal_uptake.sources.tables import conform_updates
from portal_uptake.streaming.base import (
    ENCOUNTER_SCHEMA,
    UPDATE_SCHEMA,
    watch_files,
    watch_parquet,
)
from portal_uptake.streaming.first_seen import (
    CleanPatientStream,
    DistinctEncounterStream,
)
from portal_uptake.streaming.master import MasterStream
from portal_uptake.streaming.summaries import SummaryStream
from portal_uptake.streaming.weekly import WeeklyEncounterStream

log = logging.getLogger(__name__)

_LAYOUTS = {layout.name: layout for layout in (PATIENTS, VISITS)}
_PATIENT_DEPENDENT_STREAMS = ("master", "summaries", "weekly")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if the input is unusable."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.run is _run_stream
        and args.kind in _PATIENT_DEPENDENT_STREAMS
        and not args.data_dir
    ):
        parser.error(f"the {args.kind} stream needs --data-dir")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("portal_uptake").setLevel(logging.INFO)
    try:
        args.run(args)
    except (
        MissingColumnError,
        UnclosedQuoteError,
        IncompleteRunError,
        FileNotFoundError,
        FileExistsError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _run_study(args: Namespace) -> None:
    """Turn CSV extracts into two patient tables and three activation summaries."""
    options = StudyOptions(
        include_encounters=args.include_encounters,
        site_files=args.site_files,
        date_formats=args.date_format,
        legacy_nan=args.legacy_nan,
        patient_layout=_layout_from_args(args, PATIENTS.name),
        encounter_layout=_layout_from_args(args, ENCOUNTERS.name),
    )
    run = run_study(
        _session_from_args(args),
        args.patients,
        args.output_dir,
        args.encounters,
        options,
    )
    print(json.dumps(asdict(run.report), indent=2))


def _run_verify(args: Namespace) -> None:
    """Read a study's outputs back and print their control totals; fails if the last run did not finish."""
    totals = StudyOutputs(_session_from_args(args), args.output_dir).control_totals()
    print(json.dumps([row.asDict() for row in totals.collect()], indent=2))


def _run_audit(args: Namespace) -> None:
    """Check a delivery of CSV files; fails if any of them lacks a required column or ends inside quotes."""
    totals = audit_delivery(
        _session_from_args(args),
        args.path,
        _layout_from_args(args, args.extract),
        args.output_dir,
    )
    print(json.dumps(asdict(totals), indent=2))
    if totals.files_with_broken_quoting:
        raise UnclosedQuoteError(
            f"{totals.files_with_broken_quoting} of {totals.files} files end inside quotes."
        )
    if totals.files_set_aside:
        raise MissingColumnError(
            f"{totals.files_set_aside} of {totals.files} files lack a required column."
        )


def _run_ingest(args: Namespace) -> None:
    """Land a CSV extract as a raw Parquet table for the reports."""
    ingest = ingest_patients if args.extract == PATIENTS.name else ingest_encounters
    ingest(
        _session_from_args(args),
        args.path,
        args.data_dir,
        _layout_from_args(args, args.extract),
    )


def _run_ingest_updates(args: Namespace) -> None:
    """Add a later patient CSV extract to the raw table of updates."""
    ingest_updates(
        _session_from_args(args),
        args.path,
        args.data_dir,
        args.extracted_on,
        _layout_from_args(args, PATIENTS.name),
    )


def _run_load_sites(args: Namespace) -> None:
    """Load the sites' CSV files into stored patient and encounter tables."""
    tables = SiteTables(_session_from_args(args), args.store)
    tables.load(
        args.patients,
        args.encounters,
        _layout_from_args(args, PATIENTS.name),
        _layout_from_args(args, ENCOUNTERS.name),
    )
    if args.export:
        write_table(tables.master(), args.export)


def _run_list_reports(args: Namespace) -> None:
    """Name the reports and what each is for."""
    for topic, names in reports.REPORTS_BY_TOPIC.items():
        print(
            topic,
            *(f"  {name:<30}{reports.describe_report(name)}" for name in names),
            sep="\n",
        )


def _run_report(args: Namespace) -> None:
    """Write reports on a folder of raw Parquet tables as CSV."""
    settings = {
        "first_day": args.first_day,
        "reporting_day": args.reporting_day,
        "seed": args.seed,
    }
    reports.write_reports(
        _session_from_args(args), args.names, args.data_dir, args.output_dir, **settings
    )


def _run_merge_updates(args: Namespace) -> None:
    """Merge a batch of later patient rows into a stored patient table."""
    spark = _session_from_args(args)
    store = PatientStore(spark, args.store)
    if args.data_dir:
        store.create_once(load_patients(spark, args.data_dir))
    store.merge(args.batch_no, conform_updates(spark.read.parquet(args.path)))
    if args.export:
        write_table(store.read(), args.export)


def _run_add_encounters(args: Namespace) -> None:
    """Add a batch of encounters to a stored patient master."""
    spark = _session_from_args(args)
    store = MasterStore(spark, args.store, args.date_format)
    if args.data_dir:
        store.create_once(load_patients(spark, args.data_dir))
    store.add(args.batch_no, conform(spark.read.parquet(args.path), ENCOUNTERS))
    if args.export:
        write_table(store.read(), args.export)


def _run_stream(args: Namespace) -> None:
    """Keep a stored table current from the files that land in a folder."""
    spark = _session_from_args(args)
    date_formats = args.date_format or (ISO_DATE,)
    patients = (
        load_patients(spark, args.data_dir)
        if args.kind in _PATIENT_DEPENDENT_STREAMS
        else None
    )
    if args.kind == "patients":
        stream = CleanPatientStream(spark, args.store)
        source = watch_files(spark, args.inbox)
    elif args.kind == "summaries":
        stream = SummaryStream(spark, args.store, patients)
        source = watch_parquet(spark, args.inbox, UPDATE_SCHEMA)
    else:
        source = watch_parquet(spark, args.inbox, ENCOUNTER_SCHEMA)
        if args.kind == "encounters":
            stream = DistinctEncounterStream(spark, args.store, date_formats)
        else:
            stream_cls = (
                MasterStream if args.kind == "master" else WeeklyEncounterStream
            )
            stream = stream_cls(spark, args.store, patients, date_formats)
    stream.start(source, args.interval, args.state_partitions).awaitTermination()
    if args.export and (result := stream.read()) is not None:
        write_table(result, args.export)


def _session_from_args(args: Namespace) -> SparkSession:
    return build_session(args.master, dict(args.conf))


def _layout_from_args(args: Namespace, extract: str) -> Layout:
    aliases: dict[str, list[str]] = {}
    for name, field, header in args.header:
        if name == extract:
            aliases.setdefault(field, []).append(header)
    return _LAYOUTS[extract].with_aliases(aliases)


def _parse_setting(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not value:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_header_alias(text: str) -> tuple[str, str, str]:
    target, _, header = text.partition("=")
    valid_fields = [
        f"{name}.{field}"
        for name, layout in _LAYOUTS.items()
        for field in layout.field_names
    ]
    if target not in valid_fields or not header:
        raise ArgumentTypeError(
            f"expected FIELD=HEADER with one of the fields {', '.join(valid_fields)}"
        )
    extract, field = target.split(".")
    return extract, field, header


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="portal-uptake",
        description="Measure who has activated the patient portal.",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    header_args, date_args, delivery_args, store_args, batch_args, inbox_args = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    header_args.add_argument(
        "--header",
        action="append",
        default=[],
        type=_parse_header_alias,
        metavar="FIELD=HEADER",
        help="a header of your own for a field, such as patients.portal_status=AppStatus",
    )
    date_args.add_argument(
        "--date-format",
        action="append",
        help="a date pattern; repeat it to allow several",
    )
    delivery_args.add_argument("extract", choices=_LAYOUTS)
    delivery_args.add_argument("path", help="CSV file, folder or glob")
    store_args.add_argument("store", help="folder of the stored table")
    store_args.add_argument(
        "--data-dir", help="raw tables with the patients that a new table starts from"
    )
    store_args.add_argument(
        "--export", metavar="PATH", help="also write the resulting table here as CSV"
    )
    batch_args.add_argument(
        "batch_no",
        type=int,
        help="counts from 0; a number that was applied before is skipped",
    )
    batch_args.add_argument("path", help="the batch's raw rows as Parquet")
    inbox_args.add_argument(
        "kind", choices=("patients", "encounters", *_PATIENT_DEPENDENT_STREAMS)
    )
    inbox_args.add_argument(
        "inbox", help="folder in which files land: CSV for patients, otherwise Parquet"
    )

    study = add_command("study", _run_study, header_args, date_args)
    study.add_argument("patients", help="CSV file, folder or glob")
    study.add_argument("output_dir")
    study.add_argument("--encounters", metavar="PATH", help="CSV file, folder or glob")
    study.add_argument(
        "--include-encounters",
        action="store_true",
        help="add encounter totals to the master",
    )
    study.add_argument(
        "--site-files",
        action="store_true",
        help="set unusable files aside; dates per file",
    )
    study.add_argument(
        "--legacy-nan",
        action="store_true",
        help="spell nulls 'nan' as older installations did",
    )

    add_command("verify", _run_verify).add_argument("output_dir")
    add_command("audit", _run_audit, delivery_args, header_args).add_argument(
        "output_dir"
    )
    add_command("ingest", _run_ingest, delivery_args, header_args).add_argument(
        "data_dir"
    )

    updates = add_command("ingest-updates", _run_ingest_updates, header_args)
    updates.add_argument(
        "extracted_on",
        type=date.fromisoformat,
        help="the day on which the extract was taken",
    )
    updates.add_argument("path", help="CSV file, folder or glob")
    updates.add_argument("data_dir")

    sites = add_command("load-sites", _run_load_sites, header_args)
    sites.add_argument("patients", help="folder or glob of CSV files")
    sites.add_argument("encounters", help="folder or glob of CSV files")
    sites.add_argument("store", help="folder of the stored tables")
    sites.add_argument(
        "--export",
        metavar="PATH",
        help="also write the master of the stored tables here as CSV",
    )

    add_command("list-reports", _run_list_reports)
    report = add_command("report", _run_report)
    report.add_argument("data_dir")
    report.add_argument("output_dir")
    report.add_argument("names", nargs="+", choices=reports.REPORTS, metavar="NAME")
    report.add_argument("--first-day", type=date.fromisoformat, default=FIRST_DAY)
    report.add_argument(
        "--reporting-day", type=date.fromisoformat, default=REPORTING_DAY
    )
    report.add_argument("--seed", type=int, default=0)

    add_command("merge-updates", _run_merge_updates, store_args, batch_args)
    add_command(
        "add-encounters", _run_add_encounters, store_args, batch_args, date_args
    )

    stream = add_command("stream", _run_stream, inbox_args, store_args, date_args)
    stream.add_argument(
        "--interval",
        help="keep running, such as '5 minutes'; otherwise stop once caught up",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start; about one per core",
    )
    return parser
