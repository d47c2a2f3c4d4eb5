"""Row count audits and completeness profiles for each extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from portal_uptake.functions.text import is_null_marker, is_placeholder, trimmed
from portal_uptake.session import create_local_dataframe
from portal_uptake.sources.layouts import (
    ENCOUNTERS,
    PATIENTS,
    Layout,
    conform,
    match_columns,
)
from portal_uptake.sources.tables import read_table

_CELL_CLASSES = ("null", "marker", "blank", "placeholder", "filled")


def audit_rows(raw_df: DataFrame, layout: Layout, *, one_row_per_id: bool) -> DataFrame:
    """Return one row counting an extract's rows, study columns and distinct ids. All null ids count as one id."""
    conformed_df = conform(raw_df, layout, keep=())
    counts_by_id = conformed_df.groupBy(
        trimmed(col("patient_id")).alias("patient_id")
    ).count()
    totals = counts_by_id.agg(
        lit(layout.name).alias("extract_name"),
        zeroifnull(F.sum("count")).alias("rows_read"),
        lit(len(conformed_df.columns)).alias("columns_used"),
        count("*").alias("distinct_ids"),
        zeroifnull(F.sum(when(col("patient_id").isNull(), col("count")))).alias(
            "null_id_rows"
        ),
    )
    retained_count = col("distinct_ids" if one_row_per_id else "rows_read")
    return totals.withColumns(
        {
            "rows_kept": retained_count,
            "duplicates_dropped": col("rows_read") - retained_count,
        }
    )


def profile_cells(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Count cells by class, whitespace-padded cells and distinct values for each raw column used in the study."""
    study_cols = [
        raw_df.columns[position]
        for position in match_columns(raw_df.columns, layout).values()
    ]
    text, value = col("text"), col("value")
    cell_class = (
        when(text.isNull(), "null")
        .when(is_null_marker(text), "marker")
        .when(value == "", "blank")
        .when(is_placeholder(value), "placeholder")
        .otherwise("filled")
    )
    is_filled = col("class") == "filled"

    def sum_if(condition: Column, count_col: str) -> Column:
        return F.sum(when(condition, col(count_col)).otherwise(0))

    # Union in the column names so that every column gets a row of zeros if the table is empty.
    column_names_df = create_local_dataframe(
        raw_df.sparkSession, [(name,) for name in study_cols], "column_name string"
    )
    return (
        raw_df.unpivot([], [f"`{name}`" for name in study_cols], "column_name", "text")
        .withColumn("value", trimmed(text))
        .groupBy("column_name", cell_class.alias("class"), "value")
        .agg(count("*").alias("cells"), count_if(text != value).alias("padded"))
        .unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *(
                sum_if(col("class") == name, "cells").alias(f"{name}_cells")
                for name in _CELL_CLASSES
            ),
            sum_if(is_filled, "padded").alias("padded_cells"),
            count_if(is_filled).alias("distinct_values"),
        )
    )


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of rows and columns read from each extract, patients retained and duplicate rows dropped."""
    patient_audit = audit_rows(
        read_table(spark, data_dir, "patients_raw"), PATIENTS, one_row_per_id=True
    )
    encounter_audit = audit_rows(
        read_table(spark, data_dir, "encounters_raw"), ENCOUNTERS, one_row_per_id=False
    )
    return patient_audit.unionByName(encounter_audit)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of populated cells and of each type of missing value for every raw column used in the study."""

    def profile_table(table_name: str, layout: Layout) -> DataFrame:
        profile_df = profile_cells(read_table(spark, data_dir, table_name), layout)
        return profile_df.select(lit(table_name).alias("table_name"), "*")

    return profile_table("patients_raw", PATIENTS).unionByName(
        profile_table("encounters_raw", ENCOUNTERS)
    )


REPORTS = (row_audit, missing_value_profile)
