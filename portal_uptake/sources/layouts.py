"""Field definitions for each extract, with header matching to handle schema drift.

A header matches an alias if both are equal after lowercasing and removing everything except a-z and 0-9.
Aliases are tried in priority order. Exact duplicates of a header are ignored, and if several headers still
match the alias, the last one is used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from portal_uptake.functions.text import marker_to_null

_IGNORED_IN_HEADERS = "[^a-z0-9]"
_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


class MissingColumnError(ValueError):
    """Raised when an extract is missing a required column."""


@dataclass(frozen=True)
class Field:
    name: str
    aliases: tuple[str, ...]
    required: bool = False

    def position_in(self, headers: Sequence[str]) -> int | None:
        """Return the index of the header that matches this field, or None if there is no match."""
        candidates = list(dict.fromkeys(headers))[::-1]
        matches = (
            header
            for alias in self.aliases
            for header in candidates
            if _normalize_header(header) == _normalize_header(alias)
        )
        return next(map(headers.index, matches), None)


@dataclass(frozen=True)
class Layout:
    name: str
    fields: tuple[Field, ...]

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    def with_aliases(self, extra_aliases: Mapping[str, Sequence[str]]) -> Layout:
        """Return a copy with extra, higher-priority aliases, such as a vendor's header for the portal status."""
        unknown_fields = sorted(set(extra_aliases) - set(self.field_names))
        if unknown_fields:
            raise ValueError(
                f"The {self.name} extract has no field named {', '.join(unknown_fields)}."
            )
        fields = (
            replace(f, aliases=(*extra_aliases.get(f.name, ()), *f.aliases))
            for f in self.fields
        )
        return replace(self, fields=tuple(fields))


# Header aliases that the source system exports for each field, in priority order.
PATIENTS = Layout(
    "patients",
    (
        Field("patient_id", ("DurableKey", "PatientDurableKey"), required=True),
        Field("portal_status", ("PortalStatus",), required=True),
        Field("birth_year_bin", ("PatientBirthYearBin",)),
        Field("smoking_status", ("SmokingStatus",)),
        Field("omb_race", ("OmbRace",)),
        Field("omb_ethnicity", ("OmbEthnicity",)),
        Field("first_race", ("FirstRace",)),
        Field("sex_assigned_at_birth", ("SexAssignedAtBirth",)),
    ),
)
ENCOUNTERS = Layout(
    "encounters",
    (
        Field("patient_id", ("PatientDurableKey", "DurableKey"), required=True),
        Field("enc_date", ("Date", "EncounterDate")),
        Field("encounter_key", ("EncounterKey",)),
    ),
)
# These two fields are used by the visit reports, not by the study itself.
VISIT_FIELDS = (
    Field("clinic", ("Clinic",)),
    Field("encounter_type", ("EncounterType", "Type")),
)
VISITS = replace(ENCOUNTERS, fields=(*ENCOUNTERS.fields, *VISIT_FIELDS))


def match_columns(headers: Sequence[str], layout: Layout) -> dict[str, int]:
    """Map each matched field to its index in ``headers``. Raise if a required field is missing."""
    positions = {field.name: field.position_in(headers) for field in layout.fields}
    missing_fields = [
        field
        for field in layout.fields
        if field.required and positions[field.name] is None
    ]
    if missing_fields:
        expected_columns = "; ".join(
            f"{field.name} ({' or '.join(field.aliases)})" for field in missing_fields
        )
        raise MissingColumnError(
            f"The {layout.name} extract has no column for {expected_columns}."
        )
    return {
        name: position for name, position in positions.items() if position is not None
    }


def conform(
    raw_df: DataFrame, layout: Layout, keep: Sequence[str] = ("source_order",)
) -> DataFrame:
    """Select the ``keep`` columns and the layout's fields under their canonical names.

    Date and timestamp fields are cast to ``timestamp_ntz``. Other fields are cast to string, with null markers
    replaced by null. Missing optional fields are omitted.
    """
    headers = raw_df.columns
    fields = [
        _field_value(
            position, isinstance(raw_df.schema[position].dataType, _DATE_TYPES)
        ).alias(name)
        for name, position in match_columns(headers, layout).items()
    ]
    missing_columns = [name for name in keep if name not in headers]
    if missing_columns:
        raise MissingColumnError(
            f"The {layout.name} extract has no column named {', '.join(missing_columns)}."
        )
    # Select by position, since column names that differ only in case are ambiguous in Spark.
    positional_df = raw_df.toDF(*(f"_{position}" for position in range(len(headers))))
    return positional_df.select(
        *(col(f"_{headers.index(name)}").alias(name) for name in keep), *fields
    )


@lru_cache
def _field_value(position: int, is_date: bool) -> Column:
    column = col(f"_{position}")
    return (
        column.cast("timestamp_ntz")
        if is_date
        else marker_to_null(column.cast("string"))
    )


def _normalize_header(header: str) -> str:
    return re.sub(_IGNORED_IN_HEADERS, "", header.lower())
