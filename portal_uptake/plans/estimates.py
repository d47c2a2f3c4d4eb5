"""Approximate metrics from mergeable sketches, trading a small, known error for a much smaller shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    xxhash64,
)

from portal_uptake.functions.dates import month_start
from portal_uptake.plans.encounters import (
    load_encounters,
    load_encounters_without_dates,
)
from portal_uptake.plans.master import load_master_without_dates
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import new_work_folder

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_PRECISION = 14

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Task-level sketches are merged in this many groups first, so that no single task merges them all.
_MERGE_GROUPS = 256


def monthly_patient_sketches(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a HyperLogLog ``sketch`` of patient ids per month and activation flag."""
    month = month_start(col("enc_date")).alias("month")
    # Hash the ids first, because the sketch ignores empty strings and '' is a valid id.
    sketch = hll_sketch_agg(xxhash64("patient_id"), _HLL_PRECISION)
    return (
        encounters.groupBy("patient_id", month)
        .count()
        .filter(col("month").isNotNull())
        .join(patients, "patient_id")
        .groupBy("month", "activated_flag")
        .agg(F.sum("count").alias("row_count"), sketch.alias("sketch"))
    )


def estimate_patients_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per month, per year and overall by merging monthly sketches from any number of runs."""
    month = col("month").cast("string")
    periods = array(
        substring(month, 1, len("yyyy-MM")),
        substring(month, 1, len("yyyy")),
        lit("all"),
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "activated_flag")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients_estimate"),
        )
    )


def estimate_encounter_count_quantiles(
    master: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of ``encounter_count`` per group. Each estimate is an observed value."""
    estimates = percentile_approx(
        "encounter_count", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        master.groupBy(group_col)
        .agg(count("*").alias("patients"), estimates.alias("count_estimate"))
        .withColumn("percent", lit(list(percentiles)))
        .select(group_col, "patients", inline(arrays_zip("percent", "count_estimate")))
        .select(group_col, "percent", "patients", "count_estimate")
    )


def find_frequent_ids(encounters: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find heavy hitters: all ids with at least ``1 / one_in`` of the rows, and none below half that threshold.

    Scans once and shuffles only frequent-items sketches. Their error bound is deterministic: below
    ``3.5 * total_rows / max_items_tracked``, which here is less than a quarter of the threshold.
    """
    max_items_tracked = 16 * one_in
    ids = encounters.select("patient_id").dropna()
    partial_sketches = ids.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("group")
    ).agg(
        call_function(
            "approx_top_k_accumulate", "patient_id", lit(max_items_tracked)
        ).alias("sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant: without a grouping key, Spark also runs the merge on empty partitions and fails.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", "sketch", lit(max_items_tracked)).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_rows"),
    )
    # At most 2 * one_in ids can reach half the threshold.
    candidates = call_function("approx_top_k_estimate", "sketch", lit(2 * one_in))
    return (
        merged_sketch.select("total_rows", inline(candidates))
        .filter(col("count") >= 0.75 * col("total_rows") / one_in)
        .select(
            col("item").alias("patient_id"),
            col("count").alias("rows_estimate"),
            "total_rows",
        )
    )


def approx_patients_seen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients seen per month, per year and overall.

    The monthly sketches are written under ``output_dir`` and read back to derive all periods.
    """
    path = f"{output_dir or new_work_folder(spark, 'outputs')}/monthly_patient_sketches"
    sketches = monthly_patient_sketches(
        load_patients(spark, data_dir), load_encounters(spark, data_dir)
    )
    sketches.write.parquet(path)
    return estimate_patients_per_period(
        spark.read.schema(sketches.schema).parquet(path)
    )


def approx_encounter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of encounters per patient by age group, to validate the fixed encounter count buckets."""
    return estimate_encounter_count_quantiles(
        load_master_without_dates(spark, data_dir),
        "birth_year_bin",
        (25, 50, 75, 90, 99),
    )


def approx_heavy_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report likely catch-all or test ids, which account for an implausible share of encounters (0.1% or more)."""
    return find_frequent_ids(load_encounters_without_dates(spark, data_dir))


REPORTS = (approx_patients_seen, approx_encounter_quantiles, approx_heavy_patient_ids)
