"""Expressions that derive the study's categories: recoded labels, the activation flag and count groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, when

from portal_uptake.functions.text import trimmed


@dataclass(frozen=True)
class RecodeRule:
    """Assign ``label`` to a value that equals or contains ``phrase`` and contains none of ``blockers``."""

    kind: str
    phrase: str
    label: str
    blockers: tuple[str, ...] = ()

    KINDS = ("equals", "contains")

    def __post_init__(self) -> None:
        if self.kind not in self.KINDS:
            raise ValueError(
                f"A rule's kind must be one of {self.KINDS}, not {self.kind!r}."
            )

    def matches(self, lower_text: Column) -> Column:
        phrase = lower(lit(self.phrase))
        is_match = (
            lower_text == phrase
            if self.kind == "equals"
            else lower_text.contains(phrase)
        )
        for excluded_phrase in self.blockers:
            is_match &= ~lower_text.contains(lower(lit(excluded_phrase)))
        return is_match


# The study's smoking groups. Never and Former require a full match, so "Never Smoker" and
# "Former Smoker" fall through to the default. Published results depend on this behaviour.
SMOKING_RULES = (
    RecodeRule("equals", "never", "Never"),
    RecodeRule("equals", "former", "Former"),
    RecodeRule("contains", "every day", "Current"),
    RecodeRule("contains", "some days", "Current"),
    RecodeRule("contains", "heavy smoker", "Current"),
    RecodeRule("contains", "light smoker", "Current"),
    RecodeRule(
        "contains", "smoker", "Current", blockers=("never smoker", "former", "passive")
    ),
)
SMOKING_DEFAULT = "Passive / Not Assessed"

# Encounter count buckets as (inclusive upper bound, label), and the label for counts above the last bound.
COUNT_GROUPS = ((0, "0"), (1, "1"), (3, "2-3"), (10, "4-10"))
TOP_COUNT_GROUP = "11+"


def recode(text: Column, rules: Sequence[RecodeRule], default: Column) -> Column:
    """Return the label of the first matching rule (case-insensitive), or ``default`` if none matches."""
    lower_text = lower(text)
    return coalesce(
        *(when(rule.matches(lower_text), rule.label) for rule in rules), default
    )


def smoking_group(label: Column, rules: Sequence[RecodeRule] = SMOKING_RULES) -> Column:
    """Map a standardised smoking status to its group. Not idempotent: ``Current`` does not map to itself."""
    return recode(label, rules, lit(SMOKING_DEFAULT))


def normalized_status(raw_status: Column) -> Column:
    """Trim and lowercase a portal status, mapping nulls and blanks to ``missing``."""
    return coalesce(nullif(lower(trimmed(raw_status)), lit("")), lit("missing"))


def activated_flag(trimmed_status: Column) -> Column:
    """Return 1 if the status is ``activated`` (case-insensitive), otherwise 0."""
    return when(lower(trimmed_status) == "activated", 1).otherwise(0)


def bucketize(
    value: Column, upper_bounds: Sequence[tuple[float, str]], overflow_label: str
) -> Column:
    """Return the bucket label for a value, given ascending inclusive upper bounds. Nulls are preserved."""
    cases = (when(value <= bound, label) for bound, label in upper_bounds)
    return coalesce(*cases, when(value.isNotNull(), overflow_label))


def count_group(encounter_count: Column) -> Column:
    return bucketize(encounter_count, COUNT_GROUPS, TOP_COUNT_GROUP)
