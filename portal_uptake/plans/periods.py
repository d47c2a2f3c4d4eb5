"""The study's default reporting period."""

from datetime import date

FIRST_DAY = date(2022, 1, 1)
REPORTING_DAY = date(2024, 12, 31)
