"""Significance of activation differences between groups, and adjustment for age and visit frequency.

Each report aggregates the patients to group counts in a single scan, then computes its statistics from those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, try_divide, when

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.functions.statistics import exact_product, wilson_interval
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import (
    activation_rate,
    count_groups,
    largest_group_value,
    summed_counts,
    with_dimension_totals,
)
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize

_NON_AGE_DEMOGRAPHICS = tuple(
    dimension for dimension in DEMOGRAPHICS if dimension != "birth_year_bin"
)

# The chi-square approximation is unreliable when a cell's expected count is below this threshold.
_SPARSE_CELL_THRESHOLD = 5


def rate_gaps(
    patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute each group's rate and 95% Wilson interval, and compare the rate with its dimension's largest group."""
    groups = materialize(
        count_groups(patients, dimensions).select("*", activation_rate())
    )
    rate = col("activation_rate")
    reference_rate = col("largest_rate")
    low, high = wilson_interval(col("activated"), col("patients"))
    return with_dimension_totals(
        groups,
        largest_group_value("label").alias("reference_label"),
        largest_group_value(rate).alias("largest_rate"),
    ).select(
        "dimension",
        "label",
        "patients",
        rate,
        low.alias("rate_low"),
        high.alias("rate_high"),
        "reference_label",
        (rate - reference_rate).alias("rate_difference"),
        try_divide(rate, reference_rate).alias("rate_ratio"),
    )


def measure_association(patients: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute Pearson's chi-square and Cramér's V between each dimension and activation."""
    group_size = col("patients")
    all_patients = col("all_patients")
    all_activated = col("all_activated")
    all_not_activated = all_patients - all_activated
    # A label's two cells deviate from their expected counts by the same amount, so one term covers both.
    deviation = (
        exact_product(col("activated"), all_patients)
        - exact_product(group_size, all_activated)
    ).cast("double")
    term = try_divide(
        deviation * deviation,
        group_size * exact_product(all_activated, all_not_activated).cast("double"),
    )
    sparse_cells = sum(
        (
            exact_product(group_size, marginal) < all_patients * _SPARSE_CELL_THRESHOLD
        ).cast("int")
        for marginal in (all_activated, all_not_activated)
    )
    chi_square = when(count("*") > 1, F.sum(term))
    return (
        _with_overall_counts(materialize(count_groups(patients, dimensions)))
        .groupBy("dimension")
        .agg(
            F.sum(group_size).alias("patients"),
            count("*").alias("label_count"),
            (count("*") - 1).alias("degrees_of_freedom"),
            chi_square.alias("chi_square"),
            sqrt(chi_square / F.sum(group_size)).alias("cramers_v"),
            F.sum(sparse_cells).alias("sparse_cells"),
        )
    )


def standardized_rates(
    patients: DataFrame, dimensions: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Standardize each group's rate over ``strata``, directly and indirectly, against the overall population."""
    group_size = col("patients")
    activated = col("activated")
    weight = col("stratum_patients")
    expected = F.sum(group_size * (col("stratum_activated") / weight))
    return (
        _stratified_counts(patients, dimensions, strata)
        .groupBy("dimension", "label")
        .agg(
            F.sum(group_size).alias("patients"),
            (F.sum(activated) / F.sum(group_size)).alias("crude_rate"),
            (F.sum(weight * (activated / group_size)) / F.sum(weight)).alias(
                "standardized_rate"
            ),
            (F.sum(weight) / F.max("all_patients")).alias("weight_covered"),
            expected.alias("expected_activated"),
            try_divide(F.sum(activated), expected).alias("observed_to_expected"),
        )
    )


def stratified_odds(
    patients: DataFrame, dimensions: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Compute crude and Mantel-Haenszel odds ratios of activation for each group versus all other patients."""

    def cross_products(prefix: str) -> tuple[Column, Column]:
        group_activated = col("activated").cast("double")
        group_not_activated = col("patients") - group_activated
        others_activated = col(f"{prefix}_activated") - group_activated
        others_not_activated = (
            col(f"{prefix}_patients") - col("patients") - others_activated
        )
        return (
            group_activated * others_not_activated,
            group_not_activated * others_activated,
        )

    stratum_size = col("stratum_patients")
    numerator, denominator = cross_products("stratum")
    adjusted_odds_ratio = try_divide(
        F.sum(numerator / stratum_size), F.sum(denominator / stratum_size)
    )
    return (
        _stratified_counts(patients, dimensions, strata)
        .groupBy("dimension", "label", "all_patients", "all_activated")
        .agg(
            *summed_counts(),
            count_if(stratum_size > col("patients")).alias("shared_strata"),
            adjusted_odds_ratio.alias("adjusted_odds_ratio"),
        )
        .withColumn("crude_odds_ratio", try_divide(*cross_products("all")))
        .select(
            "dimension",
            "label",
            "patients",
            "shared_strata",
            "crude_odds_ratio",
            "adjusted_odds_ratio",
        )
    )


def balance_table(patients: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each label's share of activated and non-activated patients, and the standardized difference."""
    not_activated = col("patients") - col("activated")
    p = try_divide("activated", "all_activated")
    q = try_divide(not_activated, col("all_patients") - col("all_activated"))
    return _with_overall_counts(materialize(count_groups(patients, dimensions))).select(
        "dimension",
        "label",
        "activated",
        not_activated.alias("not_activated"),
        p.alias("activated_share"),
        q.alias("not_activated_share"),
        try_divide(p - q, sqrt((p * (1 - p) + q * (1 - q)) / 2)).alias(
            "standardized_difference"
        ),
    )


def activation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's activation rate with a confidence interval, and its gap to the largest group."""
    return rate_gaps(load_patients(spark, data_dir))


def activation_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the strength of association between each patient characteristic and portal activation."""
    dimensions = (*DEMOGRAPHICS, "first_race", "encounter_count_group")
    return measure_association(load_master_without_dates(spark, data_dir), dimensions)


def age_standardized_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's age-standardized activation rate."""
    return standardized_rates(
        load_patients(spark, data_dir), _NON_AGE_DEMOGRAPHICS, strata=["birth_year_bin"]
    )


def stratified_activation_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each group's activation odds ratio before and after adjusting for age and visit frequency."""
    strata = ["birth_year_bin", "encounter_count_group"]
    return stratified_odds(
        load_master_without_dates(spark, data_dir), _NON_AGE_DEMOGRAPHICS, strata
    )


def cohort_balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activated and not activated patients side by side, as the opening table of a report."""
    return balance_table(
        load_master_without_dates(spark, data_dir),
        (*DEMOGRAPHICS, "encounter_count_group"),
    )


def _with_overall_counts(groups: DataFrame) -> DataFrame:
    totals = F.sum("patients").alias("all_patients"), F.sum("activated").alias(
        "all_activated"
    )
    return with_dimension_totals(groups, *totals)


def _stratified_counts(
    patients: DataFrame, dimensions: Sequence[str], strata: Sequence[str]
) -> DataFrame:
    """Return counts per group and stratum, joined with the stratum totals and overall totals."""
    counts = materialize(count_groups(patients, dimensions, strata))
    stratum_totals = counts.groupBy("dimension", *strata).agg(
        F.sum("patients").alias("stratum_patients"),
        F.sum("activated").alias("stratum_activated"),
    )
    return join_lookup(
        _with_overall_counts(counts), stratum_totals, ["dimension", *strata]
    )


REPORTS = (
    activation_gaps,
    activation_association,
    age_standardized_activation,
    stratified_activation_odds,
    cohort_balance_table,
)
