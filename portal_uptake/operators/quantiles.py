"""Exact integer quantiles, computed from a histogram instead of the raw values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts required by ``exact_percentile``.

    The histogram must have one row per group and value, so each window partition contains only distinct
    values. If the values are counts that sum to N, there are at most sqrt(2N) of them.
    """
    window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "_at_or_below": F.sum(count_col).over(window.orderBy(value_col)),
            "_total": F.sum(count_col).over(window),
        }
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent`` of the group at or below it."""
    return F.min(
        when(col("_at_or_below") * 100 >= col("_total") * percent, col(value_col))
    )
