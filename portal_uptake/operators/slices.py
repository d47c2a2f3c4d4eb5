"""Split long per-key sequences into contiguous slices so that hot keys span multiple window partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from portal_uptake.session import materialize, rows_per_task

SLICE_COLUMN = "_slice"

# Bounds the size of the broadcast cut points and of any table with one row per slice of a split key. Beyond
# this limit, slices grow evenly, each holding about 1/MAX_CUT_POINTS of all rows.
MAX_CUT_POINTS = 50_000

# Random cut points produce uneven slices. With a mean of a tenth of the target rows per task, about one
# slice in 22,000 exceeds that target.
_SLICES_PER_TASK = 10
_MIN_MEAN_SLICE_ROWS = 5


@dataclass(frozen=True)
class Slicer:
    """Assigns rows to slices using sorted per-key cut points.

    Cut points are sampled by row hash, so keys are split in proportion to their row count and most are not
    split at all. A row's slice depends only on its values, so it is deterministic across task retries.
    """

    key: str
    order_by: tuple[str, ...]
    cuts: DataFrame
    most_cuts: int

    @classmethod
    def fit(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> Slicer:
        """Sample cut points from ``df``. ``order_by`` columns must be fixed-width and sort ascending, nulls first."""
        row_hash = xxhash64(key, *order_by)
        mean_slice_rows = max(
            rows_per_task(df.sparkSession) // _SLICES_PER_TASK, _MIN_MEAN_SLICE_ROWS
        )
        cut_points = materialize(
            df.select(key, *order_by)
            .filter(pmod(row_hash, lit(mean_slice_rows)) == 0)
            .orderBy(row_hash)
            .limit(MAX_CUT_POINTS)
            .groupBy(xxhash64(key).alias("_key_hash"))
            .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
        )
        max_cuts_per_key = cut_points.agg(F.max(size("_cuts"))).first()[0] or 0
        return cls(key, tuple(order_by), cut_points, max_cuts_per_key)

    def all_rows(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN``: the number of the key's cut points at or before each row."""
        return self._sliced(df, "left").drop("_cuts")

    def cut_rows(self, df: DataFrame) -> DataFrame:
        """Filter to keys that have cut points, adding ``SLICE_COLUMN`` and the key's ``_last_slice``."""
        return (
            self._sliced(df, "inner")
            .withColumn("_last_slice", size("_cuts"))
            .drop("_cuts")
        )

    def _sliced(self, df: DataFrame, how: str) -> DataFrame:
        sliced = df.join(
            broadcast(self.cuts), xxhash64(self.key) == col("_key_hash"), how
        )
        sliced = sliced.drop("_key_hash").withColumn(SLICE_COLUMN, lit(0))
        # Unroll the binary search so that it stays within whole-stage codegen.
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = col(SLICE_COLUMN) + (1 << bit)
            at_or_after_cut = get("_cuts", candidate - 1) <= struct(*self.order_by)
            sliced = sliced.withColumn(
                SLICE_COLUMN,
                when(at_or_after_cut, candidate).otherwise(col(SLICE_COLUMN)),
            )
        return sliced
