"""Per-file outcomes of a study run, reported so that rejected files and unparseable dates do not go unnoticed."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from portal_uptake.functions.dates import DATE_FORMATS
from portal_uptake.sources.deliveries import Delivery

log = logging.getLogger(__name__)

FILE_REPORT = "_run/file_report"
FILE_REPORT_SCHEMA = (
    "extract_name string, file string, outcome string, records bigint, format_no int, undated_rows bigint, "
    "misfit_rows bigint, first_misfit string"
)


class FileOutcome(NamedTuple):
    """Processing result for one file.

    ``outcome`` is ``ok``, ``date warning``, ``refused`` (missing a required column) or ``unclosed quote``.
    ``format_no`` is the 1-based index of the file's date format in ``DATE_FORMATS``. ``misfit_rows`` counts the
    ``undated_rows`` whose date is present but could not be parsed.
    """

    extract_name: str
    file: str
    outcome: str
    records: int | None = None
    format_no: int | None = None
    undated_rows: int | None = None
    misfit_rows: int | None = None
    first_misfit: str | None = None


@dataclass(frozen=True)
class DateParseStats:
    """Per ``file_no``: the date format used, and (undated count, unparseable count, first unparseable value)."""

    formats: Mapping[int, str | None]
    undated: Mapping[int, tuple[int, int, str | None]]


def build_file_outcomes(
    delivery: Delivery, date_stats: DateParseStats | None, max_invalid_ratio: float
) -> Iterator[FileOutcome]:
    """Yield an outcome for each file in a delivery, logging a warning for files with too many unparseable dates."""
    for file in delivery.files:
        file_key = (delivery.layout.name, file.name)
        record_count = delivery.content.counts.get(file.file_no, 0)
        if file.lacking:
            yield FileOutcome(*file_key, "refused")
        elif file.file_no in delivery.content.unclosed:
            yield FileOutcome(*file_key, "unclosed quote")
        elif date_stats is None:
            yield FileOutcome(*file_key, "ok", record_count)
        else:
            date_format = date_stats.formats.get(file.file_no)
            format_no = (
                DATE_FORMATS.index(date_format) + 1
                if date_format in DATE_FORMATS
                else None
            )
            undated_count, invalid_count, first_invalid = date_stats.undated.get(
                file.file_no, (0, 0, None)
            )
            outcome = (
                "date warning"
                if invalid_count and invalid_count / record_count > max_invalid_ratio
                else "ok"
            )
            if outcome != "ok":
                message = "%d of %d dates in %s could not be read, such as %r. Name their format with --date-format."
                log.warning(
                    message, invalid_count, record_count, file.name, first_invalid
                )
            yield FileOutcome(
                *file_key,
                outcome,
                record_count,
                format_no,
                undated_count,
                invalid_count,
                first_invalid,
            )
