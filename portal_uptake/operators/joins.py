"""Many-to-one joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from portal_uptake.session import get_broadcast_threshold, materialize, rows_per_task

# Any key outside the 10,000 most frequent has under 0.01% of the rows and does not need salting.
_MAX_SALTED_KEYS = 10_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_TASK = 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null keys treated as equal, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with few rows per key, sized once for reuse across joins."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Create a lookup and check if it can be broadcast. ``df`` must be cheap to re-read, e.g. materialized."""
        return cls(df, fits_broadcast(df))

    def join_to(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
        key_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Null-safe join ``df`` to the lookup table. ``how`` must be ``inner`` or a left join type.

        A small table is broadcast to avoid shuffling ``df``. Otherwise hot keys are salted with a hash of each
        row's other columns. Hot keys are detected from ``key_counts``, which has the key columns and a ``rows``
        count. If it is omitted, ``df`` is evaluated an extra time to sample the keys.
        """
        if self.is_small:
            return join_null_safe(df, broadcast(self.table), keys, how)
        hot_keys = _find_hot_keys(
            _estimate_key_counts(df, keys) if key_counts is None else key_counts, keys
        )
        return _salted_join(df, self.table, keys, how, broadcast(hot_keys))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Materialize ``lookup`` and join ``df`` to it using ``Lookup.join_to``."""
    return Lookup.of(materialize(lookup)).join_to(df, keys, how, key_counts)


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys``.

    ``df`` must have no hot keys and ``keys`` must be cheap to re-read. If ``keys`` is small enough, it is
    broadcast to avoid shuffling ``df``.
    """
    return join_null_safe(
        df, broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` to estimate its size and return whether it is within the broadcast threshold."""
    variable_width_types = (StringType, ArrayType, MapType, StructType)
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, variable_width_types):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def _salted_join(
    left: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(hot_keys, xxhash64(*keys) == col("_key_hash"), "left")
        return joined.fillna({"_salts": 1}).drop("_key_hash")

    hashable_columns = [
        name
        for name, dtype in left.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = with_salt_count(left).withColumn(
        "_salt", pmod(xxhash64(*hashable_columns), col("_salts"))
    )
    replicated = with_salt_count(lookup).withColumn(
        "_salt", explode(sequence(lit(0), col("_salts") - 1))
    )
    return join_null_safe(
        salted.drop("_salts"), replicated.drop("_salts"), [*keys, "_salt"], how
    ).drop("_salt")


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate row counts per key from a sample. Sampling affects only partition balance, not results."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task(df.sparkSession))
    sample = df.select(*keys).sample(fraction=fraction, seed=0)
    return sample.groupBy(*keys).agg((count("*") / fraction).alias("rows"))


def _find_hot_keys(key_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that needs more than one task."""
    tasks_needed = ceil(F.sum("rows") / rows_per_task(key_counts.sparkSession))
    return materialize(
        key_counts.groupBy(xxhash64(*keys).alias("_key_hash"))
        .agg(least(tasks_needed, lit(_MAX_SALTS)).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_SALTED_KEYS)
    )
