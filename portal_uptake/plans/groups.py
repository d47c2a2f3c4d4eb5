"""Patient and activation counts per group, the first step of nearly every report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, min_by, struct


def activation_counts() -> list[Column]:
    """Return aggregate expressions that compute ``patients`` and ``activated`` from patient rows."""
    return [count("*").alias("patients"), F.sum("activated_flag").alias("activated")]


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated ``patients`` and ``activated`` counts."""
    return [F.sum("patients").alias("patients"), F.sum("activated").alias("activated")]


def activation_rate() -> Column:
    return (col("activated") / col("patients")).alias("activation_rate")


def count_cells(patients: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count patients and activations for each observed combination of labels."""
    return patients.groupBy(*dimensions).agg(*activation_counts())


def explode_dimensions(
    df: DataFrame, dimensions: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``dimensions`` into ``dimension`` and ``label`` columns, retaining the ``keep`` columns."""
    return df.unpivot(list(keep), list(dimensions), "dimension", "label")


def count_groups(
    patients: DataFrame, dimensions: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Count patients and activations by ``dimension``, ``label`` and optional strata, in one pass for all dimensions."""
    unpivoted_df = explode_dimensions(patients, dimensions, ["activated_flag", *strata])
    return count_cells(unpivoted_df, ["dimension", "label", *strata])


def with_dimension_totals(groups: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``dimension`` and join them back to every row.

    Labels are free text, so a window could send an unbounded number of them to one task. The totals have one row
    per dimension, which makes them safe to broadcast. ``groups`` is read twice; materialize it first.
    """
    return groups.join(
        broadcast(groups.groupBy("dimension").agg(*aggregates)), "dimension"
    )


def largest_group_value(value: str | Column) -> Column:
    """Return an aggregate selecting ``value`` from the row with the most ``patients``, breaking ties by lowest ``label``."""
    return min_by(value, struct(-col("patients"), "label"))
