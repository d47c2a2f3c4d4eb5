"""Portal status transitions, time to activation, visit conversion and decomposition of the overall rate change."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    floor,
    greatest,
    least,
    lit,
    min_by,
    product,
    try_divide,
    when,
    zeroifnull,
)

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.functions.text import marker_to_null, standard_label
from portal_uptake.plans.encounters import load_encounters
from portal_uptake.plans.groups import count_groups, with_dimension_totals
from portal_uptake.plans.history import (
    latest_versions,
    load_version_candidates,
    load_versions,
    build_status_intervals,
)
from portal_uptake.plans.patients import load_patients
from portal_uptake.plans.periods import FIRST_DAY, REPORTING_DAY
from portal_uptake.session import materialize

INTERVAL_DAYS = 30
FOLLOW_UP_DAYS = 30


def count_transitions(intervals: DataFrame) -> DataFrame:
    """Compute transition count, distinct patients and mean days in the prior status per pair of consecutive statuses.

    A base row's status has no known start date, so ``mean_days`` excludes transitions from it.
    """
    intervals = materialize(intervals)
    # The join key includes spell_no, so a placeholder ID with many rows does not skew the join.
    successors = intervals.select(
        "patient_id",
        (col("spell_no") - 1).alias("spell_no"),
        col("status").alias("next"),
    )
    return (
        intervals.join(successors, ["patient_id", "spell_no"])
        .groupBy(col("status").alias("from_status"), col("next").alias("to_status"))
        .agg(
            count("*").alias("moves"),
            count_distinct("patient_id").alias("patients"),
            avg(
                datediff(col("valid_to").cast("date"), col("valid_from").cast("date"))
            ).alias("mean_days"),
        )
    )


def compute_time_to_activation(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute ``days`` from cohort entry to first activation, right-censored at ``last_day``.

    Only patients who have never activated at entry are included. Base patients enter on ``first_day`` and later
    patients on their first update. The birth-year bin comes from the patient's earliest version.
    """
    patients = versions.groupBy("patient_id").agg(
        min_by("birth_year_bin", _valid_from()).alias("birth_year_bin"),
        greatest(F.min(_valid_from()), lit(first_day).cast("timestamp_ntz")).alias(
            "entered_at"
        ),
        _first_activation().alias("activated_at"),
    )
    entered_on = col("entered_at").cast("date")
    activated_on = col("activated_at").cast("date")
    at_risk_on_entry = col("activated_at").isNull() | (
        col("activated_at") > col("entered_at")
    )
    return patients.filter(
        at_risk_on_entry & (entered_on <= last_day) & col("patient_id").isNotNull()
    ).select(
        "birth_year_bin",
        datediff(least(activated_on, lit(last_day)), entered_on).alias("days"),
        (activated_on <= last_day).eqNullSafe(True).alias("activates"),
    )


def estimate_uptake_curves(durations: DataFrame, group_col: str) -> DataFrame:
    """Compute the Kaplan-Meier cumulative activation rate at the end of each interval with an activation or censoring.

    The product is computed daily, so patients are at risk only while observed. ``waiting`` is the number at risk at
    the start of the interval. Each window partition has at most one row per day of the period.
    """
    daily = durations.groupBy(group_col, "days").agg(
        count("*").alias("ended"), count_if("activates").alias("activated")
    )
    group_window = Window.partitionBy(group_col)
    survival_prob = product(1 - col("activated") / col("waiting")).over(
        group_window.orderBy("days")
    )
    return (
        daily.withColumn(
            "waiting", F.sum("ended").over(group_window.orderBy(desc("days")))
        )
        .withColumn("activated_share", 1 - survival_prob)
        .groupBy(
            group_col,
            (floor(col("days") / INTERVAL_DAYS) * INTERVAL_DAYS)
            .cast("int")
            .alias("from_day"),
        )
        .agg(
            F.max("waiting").alias("waiting"),
            F.sum("activated").alias("activated"),
            F.max("activated_share").alias("activated_share"),
        )
    )


def conversion_by_visit_type(
    versions: DataFrame, encounters: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count visits by not-yet-activated patients per encounter type, and those converting within ``FOLLOW_UP_DAYS``.

    Visits are deduplicated by patient, day and type. Visits without a full follow-up window in the period are excluded.
    """
    day = col("day")
    activated_on = col("activated_on")
    patients = versions.groupBy("patient_id").agg(
        F.min(_valid_from()).cast("date").alias("known_from"),
        _first_activation().cast("date").alias("activated_on"),
    )
    visit_type = standard_label(marker_to_null(col("encounter_type"))).alias(
        "encounter_type"
    )
    # Deduplication leaves each ID at most one row per day and type, so a placeholder ID cannot skew the join.
    visits = (
        encounters.select(
            "patient_id", col("enc_date").cast("date").alias("day"), visit_type
        )
        .filter(day.between(first_day, last_day - timedelta(days=FOLLOW_UP_DAYS)))
        .distinct()
    )
    conversion_count = count_if(datediff(activated_on, day) <= FOLLOW_UP_DAYS)
    return (
        visits.join(patients, "patient_id")
        .filter(
            (day >= col("known_from")) & (activated_on.isNull() | (day <= activated_on))
        )
        .groupBy("encounter_type")
        .agg(
            count("*").alias("visits"),
            conversion_count.alias("followed_by_activation"),
            (conversion_count / count("*")).alias("activation_share"),
        )
    )


def decompose_rate_change(
    old: DataFrame, new: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute the per-group Kitagawa decomposition of the overall rate change between two patient tables.

    ``mix_effect`` comes from the change in a group's patient share and ``rate_effect`` from the change in its rate.
    Summed over a dimension, they equal the overall change. A group present in only one table has no rate effect.
    """
    snapshots = {"old": old, "new": new}
    count_cols = [
        f"{side}_{metric}" for side in snapshots for metric in ("patients", "activated")
    ]
    old_groups, new_groups = (
        count_groups(patients, dimensions).toDF(
            "dimension", "label", f"{side}_patients", f"{side}_activated"
        )
        for side, patients in snapshots.items()
    )
    groups = materialize(
        old_groups.join(new_groups, ["dimension", "label"], "full").fillna(
            0, count_cols
        )
    )
    old_share, new_share = (
        zeroifnull(try_divide(f"{side}_patients", f"{side}_total"))
        for side in snapshots
    )
    old_rate, new_rate = (
        try_divide(f"{side}_activated", f"{side}_patients") for side in snapshots
    )
    mean_rate = coalesce((old_rate + new_rate) / 2, old_rate, new_rate)
    return with_dimension_totals(
        groups,
        *(F.sum(f"{side}_patients").alias(f"{side}_total") for side in snapshots),
    ).select(
        "dimension",
        "label",
        "old_patients",
        "new_patients",
        old_rate.alias("old_rate"),
        new_rate.alias("new_rate"),
        ((new_share - old_share) * mean_rate).alias("mix_effect"),
        zeroifnull((new_rate - old_rate) * (old_share + new_share) / 2).alias(
            "rate_effect"
        ),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report portal status transitions with their counts and the mean days spent in the prior status."""
    return count_transitions(build_status_intervals(load_versions(spark, data_dir)))


def time_to_activation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    reporting_day: date = REPORTING_DAY,
) -> DataFrame:
    """Report time-to-activation curves per age group for patients not yet activated at cohort entry."""
    return estimate_uptake_curves(
        compute_time_to_activation(
            load_versions(spark, data_dir), first_day, reporting_day
        ),
        "birth_year_bin",
    )


def activation_after_visit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    reporting_day: date = REPORTING_DAY,
) -> DataFrame:
    """Report the 30-day conversion rate per encounter type for visits by not-yet-activated patients."""
    encounters = load_encounters(spark, data_dir, "encounter_type")
    return conversion_by_visit_type(
        load_versions(spark, data_dir), encounters, first_day, reporting_day
    )


def activation_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall rate change after applying updates, decomposed into rate and mix effects."""
    latest_patients = latest_versions(load_version_candidates(spark, data_dir))
    return decompose_rate_change(load_patients(spark, data_dir), latest_patients)


def _valid_from() -> Column:
    return coalesce("extracted_at", lit("0001-01-01").cast("timestamp_ntz"))


def _first_activation() -> Column:
    """Return an aggregate expression for the earliest activation timestamp across a patient's versions."""
    return F.min(when(col("activated_flag") == 1, _valid_from()))


REPORTS = (
    status_transitions,
    time_to_activation,
    activation_after_visit,
    activation_change_breakdown,
)
