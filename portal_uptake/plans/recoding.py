"""Recode patient categories using an analyst-supplied table of ordered rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    lower,
    min_by,
)

from portal_uptake.columns import RAW_CATEGORIES
from portal_uptake.functions.categories import RecodeRule, recode
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import explode_dimensions
from portal_uptake.plans.patients import deduplicate_patients, standardize
from portal_uptake.session import materialize
from portal_uptake.sources.tables import read_patient_rows, read_table

MAX_INLINED_RULES = 200


def apply_rule_table(
    patients: DataFrame, rules: DataFrame, max_inlined: int = MAX_INLINED_RULES
) -> DataFrame:
    """Recode each category value once, using the ``new_label`` of the matching rule with the lowest ``rule_id``.

    Rules have ``field_name``, ``match_kind``, ``phrase`` and ``blockers`` and match case-insensitively. Incomplete
    rules and those with an unknown kind or field are skipped. Up to ``max_inlined`` rules are inlined as one
    expression per field. Larger tables are matched against the distinct values, and the result is joined back.
    """
    valid_rules = (
        rules.filter(
            col("match_kind").isin(*RecodeRule.KINDS)
            & col("field_name").isin(*RAW_CATEGORIES)
        )
        .dropna(subset=["phrase", "new_label"])
        .withColumn("blockers", coalesce(array_compact("blockers"), array()))
    )
    rule_rows = valid_rules.orderBy("rule_id").take(max_inlined + 1)
    if len(rule_rows) > max_inlined:
        return _recode_by_join(materialize(patients), valid_rules)

    rules_by_field: dict[str, list[RecodeRule]] = {}
    for row in rule_rows:
        rule = RecodeRule(
            row.match_kind, row.phrase, row.new_label, tuple(row.blockers)
        )
        rules_by_field.setdefault(row.field_name, []).append(rule)
    return patients.withColumns(
        {
            field: recode(col(field), field_rules, default=col(field))
            for field, field_rules in rules_by_field.items()
        }
    )


def recode_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode patient categories using the ``recode_rules`` table instead of the built-in smoking rules."""
    patients = deduplicate_patients(standardize(read_patient_rows(spark, data_dir)))
    rules = read_table(spark, data_dir, "recode_rules")
    return apply_rule_table(patients.select("patient_id", *RAW_CATEGORIES), rules)


def _recode_by_join(patients: DataFrame, rules: DataFrame) -> DataFrame:
    values = (
        explode_dimensions(patients, RAW_CATEGORIES, keep=[])
        .toDF("field_name", "value")
        .distinct()
    )
    value = lower("value")
    phrase = lower("phrase")
    exact_rules = rules.filter(col("match_kind") == "equals").withColumn(
        "lowered", phrase
    )
    exact_matches = join_lookup(
        values.withColumn("lowered", value), exact_rules, ["field_name", "lowered"]
    ).drop("lowered")
    substring_candidates = join_lookup(
        values, rules.filter(col("match_kind") == "contains"), ["field_name"]
    )
    is_blocked = exists("blockers", lambda blocker: value.contains(lower(blocker)))
    new_labels = materialize(
        exact_matches.unionByName(substring_candidates.filter(value.contains(phrase)))
        .filter(~is_blocked)
        .groupBy("field_name", "value")
        .agg(min_by("new_label", "rule_id").alias("new_label"))
    )
    for field in RAW_CATEGORIES:
        lookup = new_labels.filter(col("field_name") == field).select(
            col("value").alias(field), "new_label"
        )
        joined = join_lookup(patients, lookup, [field], "left")
        patients = joined.withColumn(field, coalesce("new_label", field)).drop(
            "new_label"
        )
    return patients


REPORTS = (recode_by_rules,)
