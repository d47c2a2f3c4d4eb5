"""The patient master table: cleaned patients with their encounter totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from portal_uptake.functions.categories import count_group
from portal_uptake.plans.encounters import (
    clean_encounters,
    load_encounters,
    load_encounters_without_dates,
    aggregate_by_patient,
)
from portal_uptake.plans.patients import clean_patients, load_patients
from portal_uptake.session import materialize, new_work_folder
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.tables import read_encounter_rows, read_patient_rows


def join_encounter_totals(patients: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join patients to encounter totals. Unmatched totals are dropped; patients without encounters get nulls.

    Both sides hold one row per id and are already partitioned by it, so the join adds no shuffle or skew.
    """
    return patients.join(totals.drop("row_count"), "patient_id", "left")


def with_count_group(patients: DataFrame) -> DataFrame:
    """Fill null encounter counts with 0 and add ``encounter_count_group``."""
    filled = patients.fillna({"encounter_count": 0})
    return filled.withColumn(
        "encounter_count_group", count_group(col("encounter_count"))
    )


def build_master(patients: DataFrame, encounters: DataFrame | None = None) -> DataFrame:
    """Enrich cleaned patients with encounter totals. Without ``encounters``, those columns are omitted, not zeroed."""
    if encounters is None:
        return patients
    return with_count_group(
        join_encounter_totals(patients, aggregate_by_patient(encounters))
    )


def load_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient master from ``data_dir`` as a lazy DataFrame for downstream reports."""
    return build_master(
        load_patients(spark, data_dir), load_encounters(spark, data_dir)
    )


def load_master_without_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient master without ``last_encounter_date``, saving one scan of the encounters."""
    return build_master(
        load_patients(spark, data_dir), load_encounters_without_dates(spark, data_dir)
    )


def patient_master(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned patients with their encounter count, latest encounter date and count group.

    Also writes the result as CSV under ``output_dir``, which defaults to a new directory in the shared folder.
    """
    master = materialize(load_master(spark, data_dir))
    write_table(
        master, f"{output_dir or new_work_folder(spark, 'outputs')}/patient_master"
    )
    return master


def patient_master_no_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient master with encounters disabled, returning only the ten cleaned columns."""
    return build_master(load_patients(spark, data_dir))


def patient_master_legacy_nan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient master with nulls as the string ``nan``, for reconciliation with legacy installations."""
    patients = clean_patients(read_patient_rows(spark, data_dir), legacy_nan=True)
    encounters = clean_encounters(read_encounter_rows(spark, data_dir), legacy_nan=True)
    return build_master(patients, encounters)


REPORTS = (patient_master, patient_master_no_encounters, patient_master_legacy_nan)
