"""Strict date parsing that never fails a job and does not depend on the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    timestamp_add,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

_YEAR = r"(?!0000)(\d{4})"
_ISO_DAY = _YEAR + r"-\d\d?-\d\d?"
_ISO_TIME = r"\d\d?:\d\d:\d\d(?:\.\d{1,6})?"
_US_DAY = r"(\d\d?)/(\d\d?)/" + _YEAR

# Maps each known format to its regex and the replacement that puts it in ISO order (None if not needed).
_FORMAT_PATTERNS = {
    "yyyy-M-d": (_ISO_DAY, None),
    "yyyy-M-d H:mm:ss": (f"{_ISO_DAY} {_ISO_TIME}", None),
    "yyyy-M-d'T'H:mm:ss": (f"{_ISO_DAY}T{_ISO_TIME}", None),
    "M/d/yyyy": (_US_DAY, "$3-$1-$2"),
    "M/d/yyyy H:mm": (_US_DAY + r" (\d\d?:\d\d)", "$3-$1-$2 $4:00"),
    "M/d/yyyy H:mm:ss": (_US_DAY + r" (\d\d?:\d\d:\d\d)", "$3-$1-$2 $4"),
    "yyyy/M/d": (_YEAR + r"/(\d\d?)/(\d\d?)", "$1-$2-$3"),
    "yyyyMMdd": (_YEAR + r"(\d\d)(\d\d)", "$1-$2-$3"),
}

DATE_FORMATS = tuple(_FORMAT_PATTERNS)
ISO_DATE = "yyyy-M-d"


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse ``text`` as ``timestamp_ntz`` with the first of ``formats`` that fully matches, or return null.

    A format is one of ``DATE_FORMATS`` or any other Spark datetime pattern without a time zone.
    """
    candidates = []
    for is_known, names in groupby(formats, key=_FORMAT_PATTERNS.__contains__):
        if is_known:
            candidates.append(
                _cast_to_timestamp(_to_iso_text(text, name) for name in names)
            )
        else:
            candidates.extend(_parse_pattern(text, name) for name in names)
    return coalesce(*candidates)


def fitting_format(text: Column) -> Column:
    """Return the known format that parses ``text``, or null. The formats are mutually exclusive."""
    matched_format = coalesce(
        *(when(_matches_format(text, name), name) for name in DATE_FORMATS)
    )
    return when(parse_date(text).isNotNull(), matched_format)


def parse_date_as(text: Column, format_name: Column) -> Column:
    """Parse ``text`` with the known format in ``format_name``, trying all known formats where that is null."""
    format_is_null = format_name.isNull()
    return _cast_to_timestamp(
        when(format_is_null | (format_name == name), _to_iso_text(text, name))
        for name in DATE_FORMATS
    )


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return trunc(timestamp.cast("date"), "week")


def _matches_format(text: Column, name: str) -> Column:
    return text.rlike(rf"\A{_FORMAT_PATTERNS[name][0]}\z")


def _to_iso_text(text: Column, name: str) -> Column:
    """Rewrite ``text`` in ISO order if it matches the format's regex, otherwise return null."""
    regex, replacement = _FORMAT_PATTERNS[name]
    return when(
        _matches_format(text, name),
        regexp_replace(text, regex, replacement) if replacement else text,
    )


def _cast_to_timestamp(iso_texts: Iterable[Column]) -> Column:
    """Cast the first non-null string. The cast rejects invalid dates and times but is lenient about format."""
    return coalesce(*iso_texts).try_cast("timestamp_ntz")


def _parse_pattern(text: Column, pattern: str) -> Column:
    # Parse as UTC to preserve wall-clock times that fall in a DST gap in the session time zone.
    instant = try_to_timestamp(concat(text, lit(" UTC")), lit(f"{pattern} VV"))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("MICROSECOND", unix_micros(instant), epoch)
