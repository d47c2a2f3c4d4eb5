"""Track keys across batches in Spark's state store, so per-batch cost does not grow with history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from portal_uptake.session import (
    rows_per_task,
    scratch_tables,
    tasks_sized_for,
    temporary_settings,
)

# Duplicates can arrive at any time, so keys never expire. RocksDB keeps this unbounded state on disk, off the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_first_seen_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add one marker row per key, flagged ``is_new``, in the first batch where that key appears.

    Only the keys are held in state. They are deduplicated locally before the shuffle, since ``dropDuplicates`` alone
    would send all rows of a hot key to one task.
    """

    def deduplicate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(keys, use_threads=False).aggregate(
                []
            ).to_batches()

    keys_df = df.select(*keys)
    new_keys_df = (
        keys_df.mapInArrow(deduplicate_keys, keys_df.schema)
        .dropDuplicates()
        .withColumn("is_new", lit(True))
    )
    return df.withColumn("is_new", lit(False)).unionByName(
        new_keys_df, allowMissingColumns=True
    )


@contextmanager
def in_small_tasks(batch: DataFrame) -> Iterator[DataFrame]:
    """Materialize a batch once and yield it, with parallelism inside the ``with`` block scaled to its size.

    A batch and its shuffles inherit the state store's partition count, which is fixed at the first start.
    Aggregating the batch directly would give each task a fixed fraction of it, regardless of its size.
    """
    spark = batch.sparkSession
    with scratch_tables(spark) as write_scratch_table:
        with temporary_settings(
            spark, {"spark.sql.files.maxRecordsPerFile": str(rows_per_task(spark))}
        ):
            staged_df = write_scratch_table(batch)
        with tasks_sized_for(staged_df):
            yield staged_df


def state_settings(spark: SparkSession, num_partitions: int | None) -> dict[str, str]:
    """Return the Spark settings for starting a stream. The session's state store settings take precedence."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    return settings | (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
