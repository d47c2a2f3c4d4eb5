"""Activation rates by a single dimension: the study's main summary tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, broadcast, col, count, desc, explode, lit

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.operators.numbering import number_rows, row_index_in_task
from portal_uptake.plans.groups import explode_dimensions
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize, new_work_folder
from portal_uptake.sources.csv_outputs import write_sorted_file

# Maps each summary written by a study run to its dimension column.
STUDY_SUMMARIES = {
    "summary_age": "birth_year_bin",
    "summary_race": "omb_race",
    "summary_smoking": "smoking_group",
}


def compute_group_rates(patients: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``activation_rate`` per ``dimension`` and ``label``.

    The patient with a null ID is included in the group's rate but excluded from ``n``.
    """
    return (
        explode_dimensions(patients, dimensions, ["patient_id", "activated_flag"])
        .groupBy("dimension", "label")
        .agg(
            count("patient_id").alias("n"),
            avg("activated_flag").alias("activation_rate"),
        )
    )


def select_dimension_summary(rates: DataFrame, dimension: str) -> DataFrame:
    """Filter ``compute_group_rates`` output to one dimension and rename ``label`` to that dimension."""
    dimension_rates = rates.filter(col("dimension") == dimension)
    return dimension_rates.select(col("label").alias(dimension), "n", "activation_rate")


def ranked_summary(patients: DataFrame, dimension: str) -> DataFrame:
    """Return a dimension's summary with a ``position`` column, ranked by descending rate and then by label."""
    summary = select_dimension_summary(
        compute_group_rates(patients, [dimension]), dimension
    )
    ranked = number_rows(summary, _rate_order(dimension), "position")
    return ranked.withColumn("position", col("position").cast("int"))


def write_summary(summary: DataFrame, dimension: str, path: str) -> None:
    """Write the dimension, ``n`` and ``activation_rate`` columns to one CSV file, sorted by descending rate."""
    write_sorted_file(
        summary.select(dimension, "n", "activation_rate"), path, _rate_order(dimension)
    )


def find_rate_extremes(
    patients: DataFrame,
    dimensions: Sequence[str] = DEMOGRAPHICS,
    min_group_sizes: Sequence[int] = (0, 30),
) -> DataFrame:
    """Return the groups with the highest and lowest rate per dimension and minimum group size, including ties."""
    eligible_groups = (
        materialize(compute_group_rates(patients, dimensions))
        .withColumn("min_n", explode(lit(list(min_group_sizes))))
        .filter(col("n") >= col("min_n"))
    )
    # Safe to broadcast: two rows per minimum size and dimension, regardless of input size.
    extremes = (
        eligible_groups.groupBy("min_n", "dimension")
        .agg(
            F.max("activation_rate").alias("highest"),
            F.min("activation_rate").alias("lowest"),
        )
        .unpivot(
            ["min_n", "dimension"], ["highest", "lowest"], "extreme", "activation_rate"
        )
    )
    extreme_groups = eligible_groups.join(
        broadcast(extremes), ["min_n", "dimension", "activation_rate"]
    )
    return extreme_groups.select(
        "min_n", "dimension", "extreme", "label", "n", "activation_rate"
    )


def summary_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report patient count and activation rate per birth-year bin, and write the CSV under ``output_dir``."""
    return _publish_summary(spark, data_dir, output_dir, "summary_age")


def summary_race(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report patient count and activation rate per race category, and write the CSV under ``output_dir``."""
    return _publish_summary(spark, data_dir, output_dir, "summary_race")


def summary_smoking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report patient count and activation rate per smoking group, and write the CSV under ``output_dir``."""
    return _publish_summary(spark, data_dir, output_dir, "summary_smoking")


def summary_ethnicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient count and activation rate per ethnicity."""
    return ranked_summary(load_patients(spark, data_dir), "omb_ethnicity")


def summary_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient count and activation rate per sex assigned at birth."""
    return ranked_summary(load_patients(spark, data_dir), "sex_assigned_at_birth")


def summary_encounter_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient count and activation rate per encounter count group."""
    return ranked_summary(
        load_master_without_dates(spark, data_dir), "encounter_count_group"
    )


def engagement_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dimension's highest- and lowest-rate groups, among all groups and among those with ``n`` >= 30."""
    return find_rate_extremes(load_patients(spark, data_dir))


def _rate_order(dimension: str) -> list[Column]:
    return [desc("activation_rate"), asc(dimension)]


def _publish_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str
) -> DataFrame:
    dimension = STUDY_SUMMARIES[name]
    rates = select_dimension_summary(
        compute_group_rates(load_patients(spark, data_dir), [dimension]), dimension
    )
    # Single-file output already requires one partition, so assign row numbers within that partition.
    sorted_rates = rates.repartition(1).sortWithinPartitions(*_rate_order(dimension))
    summary = materialize(
        sorted_rates.withColumn("position", (row_index_in_task() + 1).cast("int"))
    )
    write_summary(
        summary, dimension, f"{output_dir or new_work_folder(spark, 'outputs')}/{name}"
    )
    return summary


REPORTS = (
    summary_age,
    summary_race,
    summary_smoking,
    summary_ethnicity,
    summary_sex,
    summary_encounter_group,
    engagement_extremes,
)
