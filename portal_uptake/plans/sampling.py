"""Reproducible patient sampling and matching. Randomness comes from a seeded hash of the id, never from row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.functions.statistics import random_sort_keys
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.plans.patients import load_patients


def draw_stratified_sample(
    patients: DataFrame, strata: Sequence[str], one_in: int, seed: int
) -> DataFrame:
    """Sample one in ``one_in`` patients per stratum, rounded up, with weights that sum to the stratum size."""
    eligible = patients.filter(col("patient_id").isNotNull()).select(
        *strata, "patient_id"
    )
    randomized = number_rows(
        eligible,
        random_sort_keys("patient_id", seed),
        "draw_no",
        within=strata,
        group_size="stratum_patients",
    )
    sample_size = ceil(col("stratum_patients") / one_in)
    return randomized.filter(col("draw_no") <= sample_size).select(
        *strata,
        "draw_no",
        "patient_id",
        "stratum_patients",
        (col("stratum_patients") / sample_size).alias("weight"),
    )


def match_pairs(master: DataFrame, strata: Sequence[str], seed: int) -> DataFrame:
    """Pair activated with not activated patients of the same stratum until one side runs out.

    Both sides are shuffled and numbered, and equal numbers are paired, so no stratum is crossed with itself.
    """
    eligible = master.filter(col("patient_id").isNotNull())
    randomized = number_rows(
        eligible.select(*strata, "activated_flag", "patient_id", "encounter_count"),
        random_sort_keys("patient_id", seed),
        "pair_no",
        within=[*strata, "activated_flag"],
    )

    def select_cohort(flag: int, prefix: str) -> DataFrame:
        renames = {
            "patient_id": f"{prefix}_id",
            "encounter_count": f"{prefix}_encounters",
        }
        return randomized.filter(col("activated_flag") == flag).withColumnsRenamed(
            renames
        )

    pairs = select_cohort(1, "activated").join(
        select_cohort(0, "control"), [*strata, "pair_no"]
    )
    return pairs.select(
        *strata,
        "pair_no",
        "activated_id",
        "control_id",
        "activated_encounters",
        "control_encounters",
    )


def stratified_patient_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a weighted 5% sample that covers every stratum of age, race and activation."""
    strata = ("birth_year_bin", "omb_race", "activated_flag")
    return draw_stratified_sample(
        load_patients(spark, data_dir), strata, one_in=20, seed=seed
    )


def matched_patient_pairs(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Pairs of an activated and a not activated patient alike in all demographics, with their encounters."""
    return match_pairs(load_master_without_dates(spark, data_dir), DEMOGRAPHICS, seed)


REPORTS = (stratified_patient_sample, matched_patient_pairs)
