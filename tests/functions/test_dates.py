from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, lit

from portal_uptake.functions.dates import (
    DATE_FORMATS,
    fitting_format,
    parse_date,
    parse_date_as,
    week_start,
)
from tests.support import evaluate

# 2024-03-10 02:30 falls in the daylight saving gap of the test session's time zone.
VALID_DATES = {
    "2024-3-10": ("yyyy-M-d", datetime(2024, 3, 10)),
    "0001-01-01": ("yyyy-M-d", datetime(1, 1, 1)),
    "1582-10-10": ("yyyy-M-d", datetime(1582, 10, 10)),
    "2024-03-10 2:30:00.25": (
        "yyyy-M-d H:mm:ss",
        datetime(2024, 3, 10, 2, 30, 0, 250_000),
    ),
    "9999-12-31T23:59:59": ("yyyy-M-d'T'H:mm:ss", datetime(9999, 12, 31, 23, 59, 59)),
    "2/29/2024": ("M/d/yyyy", datetime(2024, 2, 29)),
    "03/10/2024 2:30": ("M/d/yyyy H:mm", datetime(2024, 3, 10, 2, 30)),
    "3/1/2024 14:30:05": ("M/d/yyyy H:mm:ss", datetime(2024, 3, 1, 14, 30, 5)),
    "2024/3/1": ("yyyy/M/d", datetime(2024, 3, 1)),
    "20240301": ("yyyyMMdd", datetime(2024, 3, 1)),
}
INVALID_DATES = [
    None,
    "",
    "today",
    "2024",
    "2024-03",
    "24-03-01",
    "0000-01-01",
    "2023-02-29",
    "13/1/2024",
    "20241301",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00",
    "2024-03-01T10:00:00Z",
    "2024-03-01 10:00:00.1234567",
    "3/1/2024 10:00:00.5",
    "\uff12\uff10\uff12\uff14-03-01",
]


def as_text(parse):
    return lambda text: parse(text).cast("string")


def test_parses_all_formats_and_returns_null_for_invalid_dates(spark):
    parsed = evaluate(spark, as_text(parse_date), [*VALID_DATES, *INVALID_DATES])
    timestamps = {
        text: ts and datetime.fromisoformat(ts) for text, ts in parsed.items()
    }
    assert timestamps == {
        text: ts for text, (_, ts) in VALID_DATES.items()
    } | dict.fromkeys(INVALID_DATES)


def test_detects_date_format(spark):
    expected = {text: fmt for text, (fmt, _) in VALID_DATES.items()} | dict.fromkeys(
        INVALID_DATES
    )
    assert evaluate(spark, fitting_format, expected) == expected


@pytest.mark.parametrize("name", DATE_FORMATS)
def test_date_formats_are_mutually_exclusive(spark, name):
    def is_parsed(text):
        return array(
            parse_date(text, [name]).isNotNull(),
            parse_date_as(text, lit(name)).isNotNull(),
        )

    assert evaluate(spark, is_parsed, VALID_DATES) == {
        text: [fmt == name] * 2 for text, (fmt, _) in VALID_DATES.items()
    }


def test_custom_formats_are_tried_in_order(spark):
    formats = ["d/M/yyyy", "M/d/yyyy", "dd.MM.yyyy HH:mm"]
    expected = {
        "1/2/2024": "2024-02-01 00:00:00",
        "1/13/2024": "2024-01-13 00:00:00",
        "10.03.2024 02:30": "2024-03-10 02:30:00",
        "31.02.2024 02:30": None,
        "2024-01-01": None,
    }
    assert (
        evaluate(spark, as_text(lambda text: parse_date(text, formats)), expected)
        == expected
    )


def test_weeks_start_on_monday(spark):
    expected = {"2024-01-07 23:59:59": date(2024, 1, 1), "2024-01-08": date(2024, 1, 8)}
    assert (
        evaluate(spark, lambda text: week_start(parse_date(text)), expected) == expected
    )
