"""Typical profiles of the patients who have not activated, by k-modes clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    element_at,
    lit,
    min_by,
    posexplode,
    struct,
)

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.session import materialize

Profile = tuple[str, ...]


def cluster_patients(
    patients: DataFrame, dimensions: Sequence[str], segments: int
) -> DataFrame:
    """Assign each patient to the nearest of ``segments`` profiles by Hamming distance.

    Alternates between assigning cells and updating each profile to its segment's modes until convergence.
    Termination is guaranteed because every update reduces the total distance, which is an integer. Only
    profiles are collected to the driver.
    """
    patients = materialize(patients.select("patient_id", *dimensions))
    cells = materialize(patients.groupBy(*dimensions).agg(count("*").alias("patients")))
    profiles: list[Profile] = []
    while True:
        seeded_profiles = _add_farthest_profiles(cells, dimensions, profiles, segments)
        profiles = _compute_modes(cells, dimensions, seeded_profiles)
        if profiles == seeded_profiles:
            break
    return _assign_nearest_profile(patients, dimensions, profiles).select(
        "patient_id", "segment_no", "profile", "distance"
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patients who have not activated, clustered into six typical profiles for planning outreach."""
    not_activated = load_master_without_dates(spark, data_dir).filter(
        col("activated_flag") == 0
    )
    return cluster_patients(
        not_activated, (*DEMOGRAPHICS, "encounter_count_group"), segments=6
    )


def _assign_nearest_profile(
    df: DataFrame, dimensions: Sequence[str], profiles: Sequence[Profile]
) -> DataFrame:
    """Add the nearest ``profile``, its ``segment_no`` and the ``distance``. Ties go to the first profile."""

    def hamming_distance(profile: Profile) -> Column:
        return sum(
            (col(name) != label).cast("int") for name, label in zip(dimensions, profile)
        )

    all_profiles = lit([list(profile) for profile in profiles]).cast(
        "array<array<string>>"
    )
    return (
        df.withColumn(
            "distances", array(*map(hamming_distance, profiles)).cast("array<int>")
        )
        .withColumn("distance", array_min("distances"))
        .withColumn(
            "segment_no", array_position("distances", col("distance")).cast("int")
        )
        .withColumn("profile", element_at(all_profiles, col("segment_no")))
    )


def _add_farthest_profiles(
    cells: DataFrame, dimensions: Sequence[str], profiles: list[Profile], k: int
) -> list[Profile]:
    """Greedily add the highest-cost cell as a profile until there are ``k`` profiles or no cells remain."""
    while len(profiles) < k:
        cost = col("patients") * coalesce("distance", lit(1)) ** 2
        seed_cell = (
            _assign_nearest_profile(cells, dimensions, profiles)
            .filter(cost > 0)
            .orderBy(cost.desc(), *dimensions)
            .first()
        )
        if seed_cell is None:
            break
        profiles = [*profiles, tuple(seed_cell[name] for name in dimensions)]
    return profiles


def _compute_modes(
    cells: DataFrame, dimensions: Sequence[str], profiles: Sequence[Profile]
) -> list[Profile]:
    """Return the most frequent labels of each non-empty segment, preferring the current label on ties."""
    labels = _assign_nearest_profile(cells, dimensions, profiles).select(
        "segment_no",
        "profile",
        "patients",
        posexplode(array(*dimensions)).alias("place", "label"),
    )
    label_changed = (col("label") != col("profile")[col("place")]).alias("moves")
    modes = (
        labels.groupBy("segment_no", "place", "label", label_changed)
        .agg(F.sum("patients").alias("patients"))
        .groupBy("segment_no", "place")
        .agg(min_by("label", struct(-col("patients"), "moves", "label")).alias("label"))
    )
    profiles_by_segment: dict[int, Profile] = {}
    for segment_no, _, label in sorted(modes.collect()):
        profiles_by_segment[segment_no] = (
            *profiles_by_segment.get(segment_no, ()),
            label,
        )
    return list(dict.fromkeys(profiles_by_segment.values()))


REPORTS = (patient_segments,)
