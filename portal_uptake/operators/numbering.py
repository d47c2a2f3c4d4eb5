"""Global and per-group row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from portal_uptake.operators.joins import join_lookup
from portal_uptake.session import materialize


def row_index_in_task() -> Column:
    """Return a zero-based index over the rows for which a task evaluates this expression."""
    # The ID stores the partition ID in its upper bits and the row index in the lower 33 bits.
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    within: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Add one-based row numbers as ``output_col``, ordered by ``order_by``, which must have no ties.

    Equivalent to ``row_number`` over a window partitioned by ``within``, but the sort is range-partitioned,
    so a large group spans many tasks. Rows are numbered within each partition, then offset by the row counts
    of the preceding partitions. When ``within`` is set, ``group_size`` optionally names an additional column
    for the group's row count.
    """
    indexed = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {"_task": spark_partition_id(), output_col: row_index_in_task()}
        )
    )
    row_counts = dict(indexed.groupBy("_task").count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[col("_task")]
    numbered = indexed.withColumn(output_col, col(output_col) + partition_offset).drop(
        "_task"
    )
    if not within:
        return numbered
    size_aggs = [count("*").alias(group_size)] if group_size else []
    group_offsets = numbered.groupBy(*within).agg(
        (F.min(output_col) - 1).alias("_earlier"), *size_aggs
    )
    numbered = join_lookup(numbered, group_offsets, within)
    return numbered.withColumn(output_col, col(output_col) - col("_earlier")).drop(
        "_earlier"
    )
