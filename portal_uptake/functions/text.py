"""Whitespace trimming and missing-value handling (null markers and placeholders) for extract text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    lit,
    lower,
    substring,
    when,
)

MISSING = "Missing"

# All Unicode whitespace characters. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that export tools write for null. Matched exactly: padded or differently cased values are ordinary text.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Values that staff and source systems enter for an unknown category. Matched ignoring case and padding.
PLACEHOLDERS = (
    "",
    "na",
    "n/a",
    "null",
    "none",
    "unknown",
    "*unknown",
    "unspecified",
    "*unspecified",
    "not applicable",
    "*not applicable",
)


def trimmed(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    # Fast path: trimming a character set is several times more expensive than checking for padding.
    last_byte = substring(text.cast("binary"), -1, 1).cast("string")
    is_trimmed = _starts_with_graphic_ascii(text) & _starts_with_graphic_ascii(
        last_byte
    )
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def is_null_marker(text: Column) -> Column:
    return text.isin(*NULL_MARKERS)


def is_placeholder(trimmed_text: Column) -> Column:
    return lower(trimmed_text).isin(*PLACEHOLDERS)


def marker_to_null(text: Column) -> Column:
    """Replace null markers with null."""
    return when(~is_null_marker(text), text)


def null_to_nan(text: Column) -> Column:
    """Replace nulls with the string ``nan``, matching legacy installations of the study."""
    return coalesce(text, lit("nan"))


def standard_label(text: Column) -> Column:
    """Trim a category value and map nulls and placeholders to ``Missing``. Case is preserved."""
    label = trimmed(text)
    return when(label.isNull() | is_placeholder(label), MISSING).otherwise(label)


def concat_matching_names(
    conditions: Mapping[str, Column], default: str | None = "none"
) -> Column:
    """Return the comma-separated names whose condition is true, or ``default`` if there are none."""
    names = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    return when(names != "", names).otherwise(default)


def _starts_with_graphic_ascii(text: Column) -> Column:
    """Check whether ``text`` starts with a printable ASCII character other than space."""
    return (text >= "!") & (text < "\x7f")
