"""Data quality checks on the cleaned categories. Review these before reporting any rates."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    lower,
    pandas_udf,
    translate,
    try_divide,
    when,
)

from portal_uptake.columns import CLEAN_CATEGORIES, DEMOGRAPHICS
from portal_uptake.functions.statistics import exact_product
from portal_uptake.functions.text import MISSING, WHITESPACE, concat_matching_names
from portal_uptake.operators.joins import join_lookup
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.groups import (
    activation_rate,
    explode_dimensions,
    count_cells,
    count_groups,
    largest_group_value,
    summed_counts,
)
from portal_uptake.plans.patients import clean_rows, load_patients
from portal_uptake.session import materialize

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"


def count_labels(patients: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count patients per ``field`` and ``label``."""
    labels = explode_dimensions(patients, fields, keep=[]).withColumnRenamed(
        "dimension", "field"
    )
    return labels.groupBy("field", "label").agg(count("*").alias("patients"))


def list_categories(
    patients: DataFrame, fields: Sequence[str] = CLEAN_CATEGORIES
) -> DataFrame:
    """List each field's labels with their ``position`` in code point order."""
    numbered = number_rows(
        count_labels(patients, fields), ["label"], "position", within=["field"]
    )
    return numbered.withColumn("position", col("position").cast("int"))


def count_missingness_patterns(patients: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute patient counts and activation rates for each combination of ``fields`` that are ``Missing``."""
    masks = {field: col(field) == MISSING for field in fields}
    annotated = patients.withColumns(
        {
            "missing_fields": concat_matching_names(masks),
            "missing_count": sum(m.cast("int") for m in masks.values()),
        }
    )
    patterns = materialize(count_cells(annotated, ["missing_fields", "missing_count"]))
    share = col("patients") / patterns.agg(F.sum("patients")).scalar()
    return patterns.select(
        "missing_fields",
        "missing_count",
        "patients",
        share.alias("patient_share"),
        activation_rate(),
    )


def find_spelling_variants(patients: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Find labels within a field that differ only in case, whitespace or Unicode normalization form."""
    labels = materialize(
        count_labels(patients, fields).withColumn(
            "family", _normalize_label(col("label"))
        )
    )
    variant_groups = (
        labels.groupBy("field", "family")
        .agg(
            count("*").alias("spellings"),
            F.sum("patients").alias("family_patients"),
            largest_group_value("label").alias("usual_label"),
        )
        .where(col("spellings") > 1)
    )
    variants = labels.join(variant_groups, ["field", "family"])
    return variants.select(
        "field", "label", "patients", "family_patients", "usual_label"
    )


def rates_by_canonical_label(
    patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute activation rates per group, merging label variants under the most frequent spelling."""
    return (
        count_groups(patients, dimensions)
        .withColumn("family", _normalize_label(col("label")))
        .groupBy("dimension", "family")
        .agg(
            largest_group_value("label").alias("label"),
            count("*").alias("spellings"),
            *summed_counts(),
        )
        .select("dimension", "label", "spellings", "patients", activation_rate())
    )


def crosstab_race_fields(patients: DataFrame) -> DataFrame:
    """Compute the patient count, activation rate and agreement for each ``omb_race`` and ``first_race`` pair."""
    pair_counts = materialize(count_cells(patients, ["omb_race", "first_race"]))
    race_totals = pair_counts.groupBy("omb_race").agg(
        F.sum("patients").alias("race_patients")
    )
    omb_race = col("omb_race")
    first_race = col("first_race")
    agreement = (
        when((omb_race == MISSING) & (first_race == MISSING), "both missing")
        .when(omb_race == MISSING, "omb missing")
        .when(first_race == MISSING, "first missing")
        .when(lower(omb_race) == lower(first_race), "same")
        .otherwise("different")
    )
    return join_lookup(pair_counts, race_totals, ["omb_race"]).select(
        "omb_race",
        "first_race",
        "patients",
        (col("patients") / col("race_patients")).alias("share_of_omb_race"),
        activation_rate(),
        agreement.alias("agreement"),
    )


def compute_source_drift(df: DataFrame, source_col: str) -> DataFrame:
    """Measure the drift between each source's value distribution and that of all other sources combined.

    ``df`` holds conformed patient rows and ``source_col`` identifies the source, such as the input file.
    ``distance`` is the total variation distance, from 0 to 1. Both distributions sum to 1, so it equals the sum
    of the positive differences in proportion, and values absent from a source need no rows.
    """
    fields = ("activated_flag", *DEMOGRAPHICS)
    cleaned = clean_rows(df).withColumn(
        "activated_flag", col("activated_flag").cast("string")
    )
    values = explode_dimensions(cleaned, fields, [source_col]).withColumnRenamed(
        "dimension", "field"
    )
    counts = materialize(
        values.groupBy(source_col, "field", "label").agg(count("*").alias("here"))
    )

    single_field_counts = counts.where(col("field") == fields[0])
    source_totals = single_field_counts.groupBy(source_col).agg(
        F.sum("here").alias("records")
    )
    value_totals = counts.groupBy("field", "label").agg(
        F.sum("here").alias("everywhere")
    )
    source_count = col("here")
    source_total = col("records")
    other_count = col("everywhere") - source_count
    other_total = lit(single_field_counts.agg(F.sum("here")).first()[0]) - source_total
    excess = greatest(
        exact_product(source_count, other_total)
        - exact_product(other_count, source_total),
        lit(0),
    )
    distance = try_divide(
        F.sum(excess).cast("double"),
        exact_product(source_total, other_total).cast("double"),
    )
    return (
        join_lookup(
            counts.join(value_totals, ["field", "label"]), source_totals, [source_col]
        )
        .groupBy(source_col, "field", "records")
        .agg(distance.alias("distance"), count_if(other_count == 0).alias("own_values"))
    )


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories after cleaning and deduplication, with sort positions and patient counts."""
    return list_categories(load_patients(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missingness patterns across demographic fields and the activation rate for each."""
    fields = (
        "birth_year_bin",
        "omb_race",
        "omb_ethnicity",
        "first_race",
        "sex_assigned_at_birth",
    )
    return count_missingness_patterns(load_patients(spark, data_dir), fields)


def label_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report label variants that split a group across summary rows, with the most frequent spelling of each."""
    manual_entry_fields = [
        field for field in CLEAN_CATEGORIES if field != "smoking_group"
    ]
    return find_spelling_variants(load_patients(spark, data_dir), manual_entry_fields)


def harmonized_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five demographic summaries with spelling variants merged."""
    return rates_by_canonical_label(load_patients(spark, data_dir))


def race_field_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the two race fields and activation differences not visible in the race summary."""
    return crosstab_race_fields(load_patients(spark, data_dir))


def _normalize_label(label: Column) -> Column:
    # Spark has no built-in Unicode normalization. This UDF runs only on distinct labels, not on every patient row.
    @pandas_udf("string")
    def normalize_nfc(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFC")

    return translate(lower(normalize_nfc(label)), WHITESPACE + _ZERO_WIDTH_SPACE, "")


REPORTS = (
    distinct_categories,
    missing_patterns,
    label_spelling_variants,
    harmonized_summaries,
    race_field_agreement,
)
