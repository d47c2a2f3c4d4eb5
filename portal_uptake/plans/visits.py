"""How often, and how regularly, activated and not activated patients are seen."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    arrays_zip,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    month,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    year,
)

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.operators.quantiles import exact_percentile, with_cumulative_counts
from portal_uptake.plans.encounters import load_encounters
from portal_uptake.plans.groups import activation_counts, explode_dimensions
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.plans.patients import load_patients
from portal_uptake.plans.periods import FIRST_DAY, REPORTING_DAY


def summarize_encounter_counts(
    master: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Summarize the distribution of encounter counts per group and activation flag, with exact quantiles."""
    group_cols = ["dimension", "label", "activated_flag"]
    encounter_count = col("encounter_count")
    patient_count = col("count")
    exploded = explode_dimensions(
        master, dimensions, ["activated_flag", "encounter_count"]
    )
    histogram = exploded.groupBy(*group_cols, "encounter_count").count()
    return (
        with_cumulative_counts(histogram, group_cols, "encounter_count", "count")
        .groupBy(*group_cols)
        .agg(
            F.sum(patient_count).alias("patients"),
            F.sum(when(encounter_count == 0, patient_count).otherwise(0)).alias(
                "unseen_patients"
            ),
            F.sum(encounter_count * patient_count).alias("encounters"),
            (F.sum(encounter_count * patient_count) / F.sum(patient_count)).alias(
                "mean_count"
            ),
            exact_percentile("encounter_count", 50).alias("median_count"),
            exact_percentile("encounter_count", 90).alias("p90_count"),
            F.max(encounter_count).alias("max_count"),
        )
    )


def compute_rolling_panel_rates(
    patients: DataFrame,
    encounters: DataFrame,
    first_day: date,
    last_day: date,
    panel_months: int = 12,
) -> DataFrame:
    """Compute monthly activation rates per birth-year bin for patients seen in the trailing ``panel_months``.

    Each visit month starts a panel membership interval that lasts until the next visit month or until it expires.
    A patient's intervals never overlap, so summing them counts each patient once without a distinct count.
    """

    def to_month_index(day: Column) -> Column:
        return (year(day) - first_day.year) * 12 + month(day) - first_day.month

    last_month = to_month_index(lit(last_day))
    visit_month = to_month_index(col("enc_date").cast("date"))
    visits = _build_visit_sequences(
        patients, encounters, visit_month, lit(1 - panel_months), last_month
    )
    end_month = least(
        col("next_visit") - 1, col("visit") + panel_months - 1, last_month
    )
    intervals = visits.groupBy(
        "birth_year_bin", "visit", end_month.alias("stay_end")
    ).agg(*activation_counts())
    return (
        intervals.withColumn("month", explode(sequence("visit", "stay_end")))
        .filter(col("month") >= 0)
        .groupBy(
            add_months(lit(first_day.replace(day=1)), "month").alias("report_month"),
            "birth_year_bin",
        )
        .agg(
            F.sum("patients").alias("panel_patients"),
            F.sum(
                when(col("month") == col("visit"), col("patients")).otherwise(0)
            ).alias("seen_patients"),
            F.sum("activated").alias("activated"),
        )
        .withColumn("activation_rate", col("activated") / col("panel_patients"))
    )


def compute_visit_gaps(
    patients: DataFrame, encounters: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Summarize the days between a patient's consecutive visit dates, per birth-year bin and activation flag."""
    group_cols = ["birth_year_bin", "activated_flag"]
    gap_days, gap_count = col("days"), col("gaps")
    visit_day = col("enc_date").cast("date")
    histogram = (
        _build_visit_sequences(
            patients, encounters, visit_day, lit(first_day), lit(last_day)
        )
        .filter(col("next_visit").isNotNull())
        .groupBy(*group_cols, datediff("next_visit", "visit").alias("days"))
        .agg(
            count("*").alias("gaps"), count_if(col("visit_no") == 0).alias("first_gaps")
        )
    )
    return (
        with_cumulative_counts(histogram, group_cols, "days", "gaps")
        .groupBy(*group_cols)
        .agg(
            F.sum("first_gaps").alias("patients"),
            F.sum(gap_count).alias("gaps"),
            (F.sum(gap_days * gap_count) / F.sum(gap_count)).alias("mean_days"),
            exact_percentile("days", 50).alias("median_days"),
            (
                F.sum(when(gap_days <= 30, gap_count).otherwise(0)) / F.sum(gap_count)
            ).alias("within_30_share"),
        )
    )


def encounter_load_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many encounters activated and not activated patients have within each demographic group."""
    return summarize_encounter_counts(load_master_without_dates(spark, data_dir))


def active_panel_activation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    reporting_day: date = REPORTING_DAY,
) -> DataFrame:
    """Report monthly activation rates for patients seen in the trailing twelve months."""
    patients = load_patients(spark, data_dir)
    encounters = load_encounters(spark, data_dir)
    return compute_rolling_panel_rates(patients, encounters, first_day, reporting_day)


def follow_up_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    reporting_day: date = REPORTING_DAY,
) -> DataFrame:
    """The time between visits of activated and not activated patients in each age group."""
    patients = load_patients(spark, data_dir)
    encounters = load_encounters(spark, data_dir)
    return compute_visit_gaps(patients, encounters, first_day, reporting_day)


def _build_visit_sequences(
    patients: DataFrame,
    encounters: DataFrame,
    visit: Column,
    period_start: Column,
    period_end: Column,
) -> DataFrame:
    """Return each patient's distinct ``visit`` days or months in a period, with ``visit_no`` and ``next_visit``.

    The collected set is bounded by the period length, even for a hot key, and is partially aggregated map-side.
    """
    patient_visits = (
        encounters.groupBy("patient_id")
        .agg(
            sort_array(
                collect_set(when(visit.between(period_start, period_end), visit))
            ).alias("visits")
        )
        .join(patients, "patient_id")
    )
    next_visits = F.slice("visits", 2, size("visits")).alias("successors")
    visit_pairs = posexplode(arrays_zip("visits", next_visits)).alias(
        "visit_no", "step"
    )
    return patient_visits.select(
        "birth_year_bin", "activated_flag", visit_pairs
    ).withColumns({"visit": col("step.visits"), "next_visit": col("step.successors")})


REPORTS = (encounter_load_by_group, active_panel_activation, follow_up_gaps)
