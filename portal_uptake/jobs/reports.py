"""Registry of reports that run on a directory of raw Parquet tables, and the job that writes them."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from portal_uptake.models import (
    imputation,
    odds,
    propensity,
    raking,
    rule_tree,
    segments,
)
from portal_uptake.plans import (
    breakdowns,
    clinics,
    disclosure,
    disparities,
    duplicates,
    encounter_quality,
    encounters,
    estimates,
    extract_profiles,
    history,
    label_quality,
    master,
    outreach,
    patients,
    recoding,
    sampling,
    sharing,
    steps,
    summaries,
    uptake,
    visits,
)
from portal_uptake.sources.csv_outputs import write_table

log = logging.getLogger(__name__)

Report = Callable[..., DataFrame]


def _collect_reports(*modules: ModuleType) -> dict[str, Report]:
    return {report.__name__: report for module in modules for report in module.REPORTS}


REPORTS_BY_TOPIC = {
    "Patient tables and summaries": _collect_reports(
        patients, encounters, master, summaries, recoding, sharing
    ),
    "Data quality": _collect_reports(
        extract_profiles, label_quality, duplicates, encounter_quality
    ),
    "Analyses": _collect_reports(
        breakdowns,
        disparities,
        clinics,
        disclosure,
        outreach,
        visits,
        sampling,
        estimates,
    ),
    "Patients over time": _collect_reports(history, uptake),
    "Models": _collect_reports(
        raking, odds, propensity, rule_tree, segments, imputation
    ),
    "Single steps": _collect_reports(steps),
}
REPORTS = {
    name: report
    for reports in REPORTS_BY_TOPIC.values()
    for name, report in reports.items()
}

# These reports write their own CSV output.
_STUDY_OUTPUTS = (
    "patients_clean",
    "patient_master",
    "shareable_patient_table",
    *summaries.STUDY_SUMMARIES,
)


def describe_report(name: str) -> str:
    """Return the first line of a report's docstring."""
    return inspect.getdoc(REPORTS[name]).splitlines()[0]


def write_reports(
    spark: SparkSession,
    names: Sequence[str],
    data_dir: str,
    output_dir: str,
    **settings: object,
) -> None:
    """Write each report as CSV to ``output_dir/<name>``.

    ``settings`` such as ``reporting_day`` or ``seed`` are passed only to reports that accept them.
    """
    for name in names:
        report = REPORTS[name]
        if name in _STUDY_OUTPUTS:
            report(spark, data_dir, output_dir)
        else:
            report_kwargs = {
                key: value
                for key, value in settings.items()
                if key in inspect.signature(report).parameters
            }
            write_table(
                _sort_by_rank(report(spark, data_dir, **report_kwargs)),
                f"{output_dir}/{name}",
            )
        log.info("Wrote %s/%s", output_dir, name)


def _sort_by_rank(df: DataFrame) -> DataFrame:
    """Sort a ranked report so that reading its part files in filename order yields rows in rank order."""
    rank_cols = [
        name for name in ("position", "priority", "rule_no") if name in df.columns
    ]
    section_cols = [name for name in ("dimension", "field") if name in df.columns]
    return df.orderBy(*section_cols, *rank_cols) if rank_cols else df
