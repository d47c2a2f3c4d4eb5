"""Intermediate pipeline outputs, for tracing an unexpected result back to the step that caused it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from portal_uptake.functions.categories import normalized_status, smoking_group
from portal_uptake.functions.dates import fitting_format, parse_date
from portal_uptake.functions.text import trimmed
from portal_uptake.operators.numbering import number_rows
from portal_uptake.plans.encounters import (
    load_encounters,
    load_encounters_without_dates,
    aggregate_by_patient,
)
from portal_uptake.plans.master import join_encounter_totals, load_master_without_dates
from portal_uptake.plans.patients import (
    deduplicate_patients,
    load_patients,
    standardize,
    trim_ids,
)
from portal_uptake.plans.summaries import STUDY_SUMMARIES, compute_group_rates
from portal_uptake.sources.tables import read_encounter_rows, read_patient_rows


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient extract conformed to the study schema, with null markers converted to nulls."""
    return read_patient_rows(spark, data_dir)


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct raw ids in each extract with their normalized ids and row counts."""

    def count_raw_ids(extract_name: str, df: DataFrame) -> DataFrame:
        raw_id = col("patient_id")
        return (
            df.groupBy(raw_id)
            .count()
            .select(
                lit(extract_name).alias("extract_name"),
                raw_id.alias("raw_id"),
                trimmed(raw_id).alias("patient_id"),
                col("count").alias("row_count"),
            )
        )

    patient_id_counts = count_raw_ids("patients", read_patient_rows(spark, data_dir))
    return patient_id_counts.unionByName(
        count_raw_ids("encounters", read_encounter_rows(spark, data_dir))
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient row's normalized portal status, from which the activation flag is derived."""
    status = normalized_status(col("portal_status")).alias("status")
    return read_patient_rows(spark, data_dir).select("source_order", status)


def recode_smoking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient row's smoking status text and recoded smoking group."""
    status = col("smoking_status")
    df = standardize(read_patient_rows(spark, data_dir))
    return df.select(
        "source_order",
        status.alias("smoking_text"),
        smoking_group(status).alias("smoking_group"),
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first row per patient, with its source order and raw categories."""
    return deduplicate_patients(trim_ids(read_patient_rows(spark, data_dir)))


def parse_encounter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct date string with its matching format, parsed value and row count."""
    date_text = col("date_text")
    date_counts = (
        read_encounter_rows(spark, data_dir)
        .groupBy(col("enc_date").alias("date_text"))
        .count()
    )
    return date_counts.select(
        date_text,
        fitting_format(date_text).alias("date_format"),
        parse_date(date_text).alias("enc_date"),
        col("count").alias("row_count"),
    )


def encounter_count_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with an encounter key per patient id, as used in the patient master."""
    return aggregate_by_patient(load_encounters_without_dates(spark, data_dir)).select(
        "patient_id", "encounter_count"
    )


def encounter_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows per patient id, the patient master's fallback for extracts without encounter keys."""
    return aggregate_by_patient(load_encounters_without_dates(spark, data_dir)).select(
        "patient_id", "row_count"
    )


def last_encounter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest encounter date per patient id, or null if none of its dates can be parsed."""
    return aggregate_by_patient(load_encounters(spark, data_dir)).select(
        "patient_id", "last_encounter_date"
    )


def attach_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to encounter totals, leaving null counts for patients without encounters."""
    return join_encounter_totals(
        load_patients(spark, data_dir),
        aggregate_by_patient(load_encounters(spark, data_dir)),
    )


def zero_fill_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's encounter count, with 0 for patients without encounters."""
    return load_master_without_dates(spark, data_dir).select(
        "patient_id", "encounter_count"
    )


def bucket_encounter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct encounter count with its count group and number of patients."""
    grouped = load_master_without_dates(spark, data_dir).groupBy(
        "encounter_count", "encounter_count_group"
    )
    return grouped.agg(count("*").alias("patients"))


def order_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age, race and smoking summaries in one table, each ranked by descending activation rate."""
    rates = compute_group_rates(
        load_patients(spark, data_dir), list(STUDY_SUMMARIES.values())
    )
    return number_rows(
        rates, [desc("activation_rate"), "label"], "position", within=["dimension"]
    )


REPORTS = (
    conform_columns,
    normalize_key,
    normalize_status,
    recode_smoking,
    dedup_keep_first,
    parse_encounter_date,
    encounter_count_keys,
    encounter_count_rows,
    last_encounter_date,
    attach_encounters,
    zero_fill_count,
    bucket_encounter_count,
    order_by_rate,
)
