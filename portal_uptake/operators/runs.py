"""Run-length encoding of per-key sequences (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from portal_uptake.operators.joins import join_lookup
from portal_uptake.operators.slices import SLICE_COLUMN, Slicer


def find_runs(df: DataFrame, *, key: str, time: str, value: str) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value`` into one row.

    Each key must have at most one row per timestamp, and values must be non-null. Null timestamps sort first.
    Returns the key, a one-based ``run_no``, the value, ``run_start``, ``run_end`` (the next run's start) and
    ``run_length``. Runs are computed per slice and then merged across slice boundaries.
    """
    rows = df.select(key, col(time).alias("_time"), col(value).alias("_value"))
    slicer = Slicer.fit(rows, key, ["_time"])
    boundaries = _resolve_slice_boundaries(
        _find_runs_per_slice(slicer.cut_rows(rows), key), key
    )
    runs = join_lookup(
        _find_runs_per_slice(slicer.all_rows(rows), key),
        boundaries,
        [key, SLICE_COLUMN],
        "left",
    )

    is_last_in_slice = col("_next").isNull()
    continuation_length = when(is_last_in_slice, col("_overhang")).otherwise(0)
    return (
        runs.fillna({"_continued": False, "_runs_before": 0, "_overhang": 0})
        .filter(~col("_continued") | (col("_run") > 1))
        .select(
            key,
            (col("_runs_before") + col("_run")).alias("run_no"),
            col("_value").alias(value),
            col("_time").alias("run_start"),
            when(is_last_in_slice, col("_overhang_end"))
            .otherwise(col("_next._time"))
            .alias("run_end"),
            (col("_length") + continuation_length).alias("run_length"),
        )
    )


def _find_runs_per_slice(df: DataFrame, key: str) -> DataFrame:
    slice_window = Window.partitionBy(key, SLICE_COLUMN)
    ordered_window = slice_window.orderBy("_time")
    run_starts = df.withColumns(
        {
            "_row": row_number().over(ordered_window),
            "_repeats": lag("_value").over(ordered_window).eqNullSafe(col("_value")),
            "_slice_rows": count("*").over(slice_window),
        }
    ).filter(~col("_repeats"))
    return run_starts.withColumns(
        {
            "_run": row_number().over(ordered_window),
            "_next": lead(struct("_row", "_time")).over(ordered_window),
        }
    ).withColumn(
        "_length", coalesce("_next._row", col("_slice_rows") + 1) - col("_row")
    )


def _resolve_slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Determine whether each slice's first run began earlier, and how far its last run extends into later slices."""
    slices = runs.groupBy(key, SLICE_COLUMN).agg(
        min_by(struct("_value", "_time", "_length", "_next"), "_run").alias("first"),
        max_by("_value", "_run").alias("last_value"),
        count("*").alias("runs"),
        F.sum("_length").alias("rows"),
    )
    ordered_window = Window.partitionBy(key).orderBy(SLICE_COLUMN)
    slices = slices.withColumns(
        {
            "_continued": lag("last_value")
            .over(ordered_window)
            .eqNullSafe(col("first._value")),
            "rows_through": F.sum("rows").over(ordered_window),
            "key_rows": F.sum("rows").over(Window.partitionBy(key)),
        }
    )

    # Find each slice's first new (not continued) run: its row offset within the key and its start time.
    is_continued = col("_continued")
    new_run_count = col("runs") - is_continued.cast("int")
    continued_rows = when(is_continued, col("first._length")).otherwise(0)
    first_new_run = struct(
        (col("rows_through") - col("rows") + continued_rows).alias("rows_before"),
        when(is_continued, col("first._next._time"))
        .otherwise(col("first._time"))
        .alias("time"),
    )
    lookahead_window = (
        Window.partitionBy(key)
        .orderBy(desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_new_run = F.min(when(new_run_count > 0, first_new_run)).over(lookahead_window)
    return slices.withColumn("next", next_new_run).select(
        key,
        SLICE_COLUMN,
        "_continued",
        (F.sum(new_run_count).over(ordered_window) - col("runs")).alias("_runs_before"),
        (coalesce("next.rows_before", "key_rows") - col("rows_through")).alias(
            "_overhang"
        ),
        col("next.time").alias("_overhang_end"),
    )
