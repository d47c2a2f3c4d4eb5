"""Statistical disclosure control for two-way tables, using primary and complementary cell suppression."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from portal_uptake.operators.joins import join_lookup
from portal_uptake.plans.groups import activation_rate, count_cells
from portal_uptake.plans.patients import load_patients
from portal_uptake.session import store

SMALL_CELL_THRESHOLD = 10


def build_suppressed_table(
    patients: DataFrame, rows: str, columns: str, threshold: int = SMALL_CELL_THRESHOLD
) -> DataFrame:
    """Cross-tabulate patient counts and activation rates, with nulls in suppressed (``hidden``) cells.

    A cell is ``small`` if its activated or non-activated count is between 1 and ``threshold``. Marginal totals
    are public, so a row or column with exactly one suppressed cell needs a complementary suppression. That can
    create a disclosure risk on the other axis, so passes alternate between rows and columns until none remains.
    Each row or column needs this at most once.
    """
    activated = col("activated")
    not_activated = col("patients") - col("activated")
    is_small = activated.between(1, threshold) | not_activated.between(1, threshold)
    cells = store(
        count_cells(patients, [rows, columns]).withColumns(
            {"small": is_small, "hidden": is_small}
        )
    )

    for iteration, (axis, other_axis) in enumerate(
        cycle([(rows, columns), (columns, rows)])
    ):
        suppressions = store(_find_complementary_suppressions(cells, axis, other_axis))
        if not suppressions.isEmpty():
            flagged = cells.join(
                suppressions.withColumn("cover", lit(True)), [rows, columns], "left"
            )
            cells = store(
                flagged.withColumn("hidden", coalesce("cover", "hidden")).drop("cover")
            )
        elif iteration > 0:
            break

    is_published = ~col("hidden")
    return cells.select(
        rows,
        columns,
        "small",
        "hidden",
        when(is_published, col("patients")).alias("patients"),
        when(is_published, activation_rate()).alias("activation_rate"),
    )


def publishable_age_race_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report activation by age and race, suppressing cells that could identify small groups of patients."""
    return build_suppressed_table(
        load_patients(spark, data_dir), "birth_year_bin", "omb_race"
    )


def _find_complementary_suppressions(
    cells: DataFrame, axis: str, other_axis: str
) -> DataFrame:
    """Select an additional cell to suppress for each ``axis`` value with exactly one suppressed cell.

    Prefers cells that create no new disclosure risk on ``other_axis``, then those with the fewest patients.
    """
    disclosure_risk = cells.groupBy(other_axis).agg(
        (~bool_or("hidden") & (count("*") > 1)).alias("would_expose")
    )
    cost = when(~col("hidden"), struct("would_expose", "patients", other_axis))
    return (
        join_lookup(cells, disclosure_risk, [other_axis])
        .groupBy(axis)
        .agg(
            count_if("hidden").alias("hidden_cells"),
            F.min(cost)[other_axis].alias(other_axis),
        )
        .filter((col("hidden_cells") == 1) & col(other_axis).isNotNull())
        .select(axis, other_axis)
    )


REPORTS = (publishable_age_race_table,)
