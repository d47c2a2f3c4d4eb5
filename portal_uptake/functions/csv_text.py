"""Expressions for parsing raw CSV records: comma-delimited, with doubled quotes and literal backslashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, from_csv, lit, regexp_count, replace

# Spark's parser drops NUL inside quotes and leaks any text after U+FFFF into the next record. Both characters are
# therefore escaped as U+FFFE plus a letter before parsing.
_ESCAPE_CHAR = "\ufffe"
_ESCAPE_SEQUENCES = {
    _ESCAPE_CHAR: f"{_ESCAPE_CHAR}e",
    "\uffff": f"{_ESCAPE_CHAR}f",
    "\x00": f"{_ESCAPE_CHAR}n",
}


def parse_record(record: Column, schema: str) -> Column:
    """Parse a CSV record into a struct by position. Decode its string fields with ``unescape_field``.

    Missing and empty fields are null, and extra fields are ignored.
    """
    for char, escape_sequence in _ESCAPE_SEQUENCES.items():
        record = replace(record, lit(char), lit(escape_sequence))
    return from_csv(record, schema, {"escape": '"', "mode": "PERMISSIVE"})


def unescape_field(field: Column) -> Column:
    """Restore the characters that ``parse_record`` escaped in a string field."""
    for char, escape_sequence in reversed(_ESCAPE_SEQUENCES.items()):
        field = replace(field, lit(escape_sequence), lit(char))
    return field


def count_fields(record: Column) -> Column:
    """Return the record's field count, which Spark's parser does not expose."""
    # Possessive quantifiers keep matching linear and avoid a stack overflow on very long fields.
    return regexp_count(
        concat(lit(","), record), lit(r',(?:"(?:[^"]++|"")*+")?+[^,]*+')
    )
