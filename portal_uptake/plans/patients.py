"""Clean and deduplicate raw patient rows into one row per patient."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from portal_uptake.columns import CLEAN_COLUMNS, RAW_CATEGORIES
from portal_uptake.functions.categories import (
    SMOKING_RULES,
    RecodeRule,
    activated_flag,
    normalized_status,
    smoking_group,
)
from portal_uptake.functions.text import null_to_nan, standard_label, trimmed
from portal_uptake.operators.dedup import keep_first
from portal_uptake.session import materialize, new_work_folder
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.tables import read_patient_rows


def trim_ids(df: DataFrame, *, legacy_nan: bool = False) -> DataFrame:
    """Trim the ids of conformed rows, preserving case and leading zeros. With ``legacy_nan``, nulls become ``nan``."""
    patient_id = col("patient_id")
    return df.withColumn(
        "patient_id", trimmed(null_to_nan(patient_id) if legacy_nan else patient_id)
    )


def standardize(df: DataFrame, *, legacy_nan: bool = False) -> DataFrame:
    """Trim the id and category columns of conformed rows, and label missing category values ``Missing``.

    Category columns absent from the extract are added as ``Missing``. With ``legacy_nan``, nulls in existing
    id and category columns become the string ``nan`` instead. Other columns pass through.
    """
    return trim_ids(df, legacy_nan=legacy_nan).withColumns(
        _standard_labels(tuple(df.columns), legacy_nan)
    )


def clean_rows(
    df: DataFrame,
    *,
    legacy_nan: bool = False,
    smoking_rules: Sequence[RecodeRule] = SMOKING_RULES,
) -> DataFrame:
    """Clean conformed rows, returning the ten cleaned columns followed by any extra input columns."""
    return _clean_categories(
        trim_ids(df, legacy_nan=legacy_nan), legacy_nan, smoking_rules
    )


def deduplicate_patients(df: DataFrame) -> DataFrame:
    """Keep the first row per trimmed id in source order, even if a later row is activated or more complete."""
    return keep_first(df, ["patient_id"], ["source_order"])


def clean_patients(
    df: DataFrame,
    *,
    legacy_nan: bool = False,
    smoking_rules: Sequence[RecodeRule] = SMOKING_RULES,
) -> DataFrame:
    """Clean and deduplicate conformed rows by patient id. All null ids are treated as a single patient."""
    deduplicated = deduplicate_patients(trim_ids(df, legacy_nan=legacy_nan))
    return _clean_categories(deduplicated, legacy_nan, smoking_rules).select(
        *CLEAN_COLUMNS
    )


def get_distinct_patient_ids(df: DataFrame) -> DataFrame:
    """Return the same non-null ids as ``clean_patients`` without requiring a sort."""
    return trim_ids(df).select("patient_id").dropna().distinct()


def load_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned patient table from ``data_dir`` as a lazy DataFrame for downstream reports."""
    return clean_patients(read_patient_rows(spark, data_dir))


def patients_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one cleaned row per patient, with standardized categories, a smoking group and an activation flag.

    Also writes the result as CSV under ``output_dir``, which defaults to a new directory in the shared folder.
    """
    patients = materialize(load_patients(spark, data_dir))
    write_table(
        patients, f"{output_dir or new_work_folder(spark, 'outputs')}/patients_clean"
    )
    return patients


def standardize_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw patient rows with values trimmed and missing-value markers standardized to one label."""
    standardized = standardize(read_patient_rows(spark, data_dir))
    return standardized.select("source_order", "patient_id", *RAW_CATEGORIES)


def smoking_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapping from smoking status text to smoking group, with row counts."""
    return (
        standardize(read_patient_rows(spark, data_dir))
        .groupBy(col("smoking_status").alias("smoking_text"))
        .agg(count("*").alias("row_count"))
        .select(
            "smoking_text",
            smoking_group(col("smoking_text")).alias("smoking_group"),
            "row_count",
        )
    )


def activation_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the activation flag and row count for each normalized portal status."""
    return (
        read_patient_rows(spark, data_dir)
        .groupBy(normalized_status(col("portal_status")).alias("status"))
        .agg(count("*").alias("row_count"))
        .select(
            "status", activated_flag(col("status")).alias("activated_flag"), "row_count"
        )
    )


def _clean_categories(
    df: DataFrame, legacy_nan: bool, smoking_rules: Sequence[RecodeRule]
) -> DataFrame:
    extra_cols = [name for name in df.columns if name not in CLEAN_COLUMNS]
    return (
        df.withColumns(_standard_labels(tuple(df.columns), legacy_nan))
        .withColumns(_derived_columns(tuple(smoking_rules)))
        .withColumn("smoking_status", col("smoking_group"))
        .select(*CLEAN_COLUMNS, *extra_cols)
    )


# Cached because building these expressions takes hundreds of JVM calls and streaming needs them for every micro-batch.
@lru_cache
def _standard_labels(present: tuple[str, ...], legacy_nan: bool) -> dict[str, Column]:
    def get_raw_column(name: str) -> Column:
        if name not in present:
            return lit(None).cast("string")
        return null_to_nan(col(name)) if legacy_nan else col(name)

    return {name: standard_label(get_raw_column(name)) for name in RAW_CATEGORIES}


@lru_cache
def _derived_columns(smoking_rules: tuple[RecodeRule, ...]) -> dict[str, Column]:
    return {
        "smoking_group": smoking_group(col("smoking_status"), smoking_rules),
        "activated_flag": activated_flag(col("portal_status")),
    }


REPORTS = (patients_clean, standardize_missing, smoking_recode, activation_flag)
