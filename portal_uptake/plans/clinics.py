"""Activation by clinic, where patients are offered the portal and where a campaign would be run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt, try_divide, when

from portal_uptake.functions.text import MISSING, marker_to_null, standard_label
from portal_uptake.operators.dedup import keep_first
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.encounters import load_encounters_without_dates
from portal_uptake.plans.groups import activation_rate, count_cells, summed_counts
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize, tasks_sized_for
from portal_uptake.sources.tables import read_encounter_rows, read_patient_rows

# Conventional funnel plot control limit, in standard deviations. One clinic in 370 falls outside it by chance.
CONTROL_LIMIT = 3.0


def with_most_frequent_clinic(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add each patient's most frequent ``clinic``, or ``Missing`` if none is recorded. Ties go to the lowest label."""
    clinic = standard_label(marker_to_null(col("clinic"))).alias("clinic")
    visit_counts = encounters.groupBy("patient_id", clinic).count()
    top_clinics = keep_first(
        visit_counts,
        ["patient_id"],
        [col("clinic") == MISSING, desc("count"), "clinic"],
    )
    return patients.join(top_clinics.drop("count"), "patient_id", "left").fillna(
        {"clinic": MISSING}
    )


def compare_clinics(patients: DataFrame) -> DataFrame:
    """Compare each clinic's observed activations with its age-adjusted expected count and flag outliers."""
    cells = materialize(count_cells(patients, ["clinic", "birth_year_bin"]))
    age_rates = cells.groupBy("birth_year_bin").agg(
        (F.sum("activated") / F.sum("patients")).alias("age_rate")
    )
    expected = col("patients") * col("age_rate")
    z_score = try_divide(
        F.sum("activated") - F.sum(expected),
        sqrt(F.sum(expected * (1 - col("age_rate")))),
    )
    outlier_status = (
        when(col("z_score") > CONTROL_LIMIT, "above")
        .when(col("z_score") < -CONTROL_LIMIT, "below")
        .otherwise("as expected")
    )
    return (
        join_lookup(cells, age_rates, ["birth_year_bin"])
        .groupBy("clinic")
        .agg(
            *summed_counts(),
            F.sum(expected).alias("expected_activated"),
            z_score.alias("z_score"),
        )
        .select(
            "clinic",
            "patients",
            "activated",
            activation_rate(),
            "expected_activated",
            "z_score",
        )
        .withColumn("standing", outlier_status)
    )


def activation_by_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report age-adjusted activation by clinic, attributing each patient to their most frequent clinic."""
    encounters = load_encounters_without_dates(spark, data_dir, "clinic")
    # There can be nearly as many patient-clinic pairs as encounters, so aggregation may barely reduce the row count.
    with tasks_sized_for(
        read_encounter_rows(spark, data_dir), read_patient_rows(spark, data_dir)
    ):
        return compare_clinics(
            with_most_frequent_clinic(load_patients(spark, data_dir), encounters)
        )


REPORTS = (activation_by_clinic,)
