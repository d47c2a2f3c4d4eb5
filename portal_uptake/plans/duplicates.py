"""Reports on the rows dropped by keep-first patient deduplication and their effect on activation rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, max_by, min_by, struct

from portal_uptake.columns import CLEAN_CATEGORIES, DEMOGRAPHICS
from portal_uptake.functions.text import concat_matching_names
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import explode_dimensions
from portal_uptake.plans.patients import clean_rows
from portal_uptake.sources.tables import read_patient_rows


def get_dropped_duplicates(cleaned_rows: DataFrame) -> DataFrame:
    """Return all but the first row for each patient id, with the fields that differ from that first row."""
    first_row = F.min(struct("source_order", "activated_flag", *CLEAN_CATEGORIES))
    duplicate_ids = (
        cleaned_rows.groupBy("patient_id")
        .agg(first_row.alias("kept"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    differing_fields = concat_matching_names(
        {field: col(field) != col("kept")[field] for field in CLEAN_CATEGORIES}
    )
    return (
        join_lookup(cleaned_rows, duplicate_ids, ["patient_id"])
        .filter(col("source_order") != col("kept.source_order"))
        .select(
            "source_order",
            "patient_id",
            col("kept.source_order").alias("kept_source_order"),
            differing_fields.alias("differing_fields"),
            (col("activated_flag") > col("kept.activated_flag")).alias(
                "activation_lost"
            ),
        )
    )


def rates_by_duplicate_rule(
    cleaned_rows: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Compute group rates under the first, last, any and all deduplication rules, using each patient's first-row labels."""
    patients = cleaned_rows.groupBy("patient_id").agg(
        min_by(struct(*dimensions), "source_order").alias("labels"),
        (count("*") > 1).alias("repeated"),
        min_by("activated_flag", "source_order").alias("rate_first"),
        max_by("activated_flag", "source_order").alias("rate_last"),
        F.max("activated_flag").alias("rate_any"),
        F.min("activated_flag").alias("rate_all"),
    )
    rate_cols = ["rate_first", "rate_last", "rate_any", "rate_all"]
    return (
        explode_dimensions(
            patients.select("labels.*", "repeated", *rate_cols),
            dimensions,
            ["repeated", *rate_cols],
        )
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("patients"),
            count_if("repeated").alias("repeated_patients"),
            *(avg(rate_col).alias(rate_col) for rate_col in rate_cols),
        )
    )


def dropped_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patient rows dropped by deduplication and how each differs from the retained row."""
    return get_dropped_duplicates(clean_rows(read_patient_rows(spark, data_dir)))


def duplicate_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sensitivity of each group's activation rate to the choice of deduplication rule."""
    return rates_by_duplicate_rule(clean_rows(read_patient_rows(spark, data_dir)))


REPORTS = (dropped_duplicate_rows, duplicate_rule_sensitivity)
