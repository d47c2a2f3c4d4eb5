"""Multidimensional activation breakdowns for charts, drill-downs and finding underperforming segments."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, desc, lit, lower, when

from portal_uptake.columns import DEMOGRAPHICS
from portal_uptake.functions.statistics import exact_product
from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import (
    activation_rate,
    count_cells,
    count_groups,
    summed_counts,
)
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import materialize


def cube(patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS) -> DataFrame:
    """Compute counts and rates for every subset of the dimensions. Null marks a rolled-up dimension.

    Patients are pre-aggregated to the finest grain, so the cube expands cells rather than patient rows.
    """
    depth = sum(col(dimension).isNotNull().cast("int") for dimension in dimensions)
    subtotals = (
        count_cells(patients, dimensions).cube(*dimensions).agg(*summed_counts())
    )
    return subtotals.select(
        *dimensions, depth.alias("depth"), "patients", "activated", activation_rate()
    )


def status_distribution(
    patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS
) -> DataFrame:
    """Return patient counts and shares for every group and observed status, including zero counts."""
    with_status = patients.withColumn("status", lower("portal_status"))
    counts = materialize(
        count_groups(with_status, dimensions, strata=["status"]).drop("activated")
    )
    is_known = col("status") != "missing"
    group_totals = counts.groupBy("dimension", "label").agg(
        F.sum("patients").alias("group_patients"),
        F.sum(when(is_known, col("patients"))).alias("known_patients"),
    )
    # Each dimension covers all patients, so every status appears in every dimension.
    statuses = counts.select("dimension", "status").distinct()
    return (
        join_lookup(group_totals, statuses, ["dimension"])
        .join(counts, ["dimension", "label", "status"], "left")
        .fillna({"patients": 0})
        .select(
            "dimension",
            "label",
            "status",
            "patients",
            (col("patients") / col("group_patients")).alias("share"),
            when(is_known, col("patients") / col("known_patients")).alias(
                "share_of_known"
            ),
        )
    )


def weakest_segments(
    patients: DataFrame, dimensions: Sequence[str] = DEMOGRAPHICS, top_n: int = 25
) -> DataFrame:
    """Return the two- and three-dimension segments with the largest activation shortfall against the overall rate.

    Shortfalls are scaled by the total patient count and compared as integers, so ties are exact. All
    segments tied at the ``top_n`` cutoff are included.
    """
    cells = materialize(count_cells(patients, dimensions))
    totals = cells.agg(*summed_counts()).first()
    scaled_expected = exact_product(col("patients"), lit(totals.activated))
    scaled_shortfall = scaled_expected - exact_product(
        col("activated"), lit(totals.patients)
    )
    grouping_sets = [
        subset for size in (2, 3) for subset in combinations(dimensions, size)
    ]
    segments = materialize(
        cells.groupingSets(grouping_sets, *dimensions)
        .agg(*summed_counts())
        .withColumn("scaled", scaled_shortfall)
        .filter(col("scaled") > 0)
    )
    top_shortfalls = array(
        *(lit(row.scaled) for row in segments.orderBy(desc("scaled")).take(top_n))
    )
    position = array_position(
        top_shortfalls.cast("array<decimal(38,0)>"), col("scaled")
    ).cast("int")
    return segments.select(
        *dimensions,
        "patients",
        "activated",
        activation_rate(),
        (col("scaled").cast("double") / lit(totals.patients)).alias("shortfall"),
        position.alias("position"),
    ).filter(col("position") > 0)


def activation_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activation for every combination of the five demographic dimensions, with all subtotals."""
    return cube(load_patients(spark, data_dir))


def status_mix_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report portal status by group. Unlike the activation flag, this separates pending, declined and unknown."""
    return status_distribution(load_patients(spark, data_dir))


def lowest_activation_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 25 demographic segments with the largest shortfall in activations against the overall rate."""
    return weakest_segments(load_patients(spark, data_dir))


REPORTS = (activation_cube, status_mix_by_group, lowest_activation_segments)
