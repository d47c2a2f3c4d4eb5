"""Readers for the raw Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portal_uptake.sources.layouts import ENCOUNTERS, PATIENTS, conform


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patient extract with canonical field names and ``source_order``."""
    return conform(read_table(spark, data_dir, "patients_raw"), PATIENTS)


def read_encounter_rows(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the encounter extract with canonical field names, ``source_order`` and any ``extra_columns``.

    The ``counted`` flag of an ingested extract is preserved, since it depends on each row's source file.
    """
    raw_df = read_table(spark, data_dir, "encounters_raw")
    flag_columns = ["counted"] if "counted" in raw_df.columns else []
    return conform(
        raw_df, ENCOUNTERS, keep=("source_order", *flag_columns, *extra_columns)
    )


def read_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read patient updates with the same layout as ``read_patient_rows``, plus ``extracted_at``."""
    return conform_updates(read_table(spark, data_dir, "patient_updates"))


def conform_updates(raw_df: DataFrame) -> DataFrame:
    return conform(raw_df, PATIENTS, keep=("source_order", "extracted_at"))
