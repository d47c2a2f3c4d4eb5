"""Incremental Parquet tables with atomic, idempotent batch writes.

Each batch is written to a new numbered folder and is committed once Spark writes its ``_SUCCESS`` marker. Nothing
is overwritten, so readers never see a partial batch. Each table supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from portal_uptake.sources import files


class BatchStore:
    """Stores numbered batches under one path and exposes only the committed ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._known_complete: set[str] = set()
        self._written_here: dict[int, str] = {}
        self._schema: StructType | None = None

    def folders(self) -> dict[int, str]:
        committed = {}
        for name in files.list_names(self.spark, self.path):
            match = re.fullmatch(r"batch-(\d+)-\w+", name)
            folder = f"{self.path}/{name}"
            if match and (
                folder in self._known_complete
                or files.exists(self.spark, f"{folder}/_SUCCESS")
            ):
                committed[int(match[1])] = folder
        self._known_complete = set(committed.values())
        return committed

    def holds(self, batch_id: int) -> bool:
        return batch_id in self.folders()

    def write_once(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch is already committed."""
        if self.holds(batch_id):
            return
        folder = f"{self.path}/batch-{batch_id:010d}-{uuid.uuid4().hex[:8]}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._written_here[batch_id] = folder
        self._schema = df.schema

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame | None:
        """Read the batches from ``start`` (inclusive) to ``stop`` (exclusive), or return None if there are none."""
        paths = [
            path
            for batch_id, path in self.folders().items()
            if batch_id >= start and (stop is None or batch_id < stop)
        ]
        if not paths:
            return None
        df = self.spark.read.load(paths, "parquet", self._schema)
        self._schema = df.schema
        return df

    def read_latest(self) -> DataFrame | None:
        return self.read(start=max(self.folders(), default=0))

    def size_in_bytes(self, start: int) -> int:
        return sum(
            files.size_in_bytes(self.spark, path)
            for batch_id, path in self.folders().items()
            if batch_id >= start
        )

    def discard_own(self, stop: int) -> None:
        """Delete the batches before ``stop`` that this instance wrote. Batches from other runs are retained."""
        for batch_id in [
            written_id for written_id in self._written_here if written_id < stop
        ]:
            files.remove_folder(self.spark, self._written_here.pop(batch_id))


class MergeOnReadTable:
    """A snapshot and its subsequent changes, combined at read time by ``merge(snapshot, changes)``.

    Applying a batch writes only its changes. They are compacted into a new snapshot once they reach half the
    snapshot's size or the batch count limit, which avoids rewriting a large table for every small batch.
    """

    REWRITE_AT_SHARE = 0.5
    REWRITE_AT_BATCHES = 100

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        self.path = str(path)
        self._merge = merge
        # Snapshot n holds the result of all batches before n.
        self._snapshots = BatchStore(spark, f"{path}/snapshots")
        self._changes = BatchStore(spark, f"{path}/changes")

    def create_once(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not already exist."""
        if not self._snapshots.folders():
            self._snapshots.write_once(0, df)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` can restrict the merge to a subset of keys."""
        snapshot_id = self._snapshot_no()
        snapshot_df = key_filter(self._snapshots.read(snapshot_id, snapshot_id + 1))
        changes_df = self._changes.read(snapshot_id)
        return (
            snapshot_df
            if changes_df is None
            else self._merge(snapshot_df, key_filter(changes_df))
        )

    def needs(self, batch_id: int) -> bool:
        """Return whether the batch has yet to be applied. Batch IDs start at 0, and skipping one is an error."""
        next_batch_id = max(
            [
                self._snapshot_no(),
                *(applied_id + 1 for applied_id in self._changes.folders()),
            ]
        )
        if batch_id > next_batch_id:
            raise ValueError(
                f"{self.path} expects batch {next_batch_id} next, not batch {batch_id}."
            )
        return batch_id == next_batch_id

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        if not self.needs(batch_id):
            return
        self._changes.write_once(batch_id, changes_df)
        snapshot_id = self._snapshot_no()
        size_limit_reached = self._changes.size_in_bytes(
            snapshot_id
        ) >= self.REWRITE_AT_SHARE * self._snapshots.size_in_bytes(snapshot_id)
        if size_limit_reached or batch_id + 1 - snapshot_id >= self.REWRITE_AT_BATCHES:
            self._snapshots.write_once(batch_id + 1, self.read())
            # Retain the previous snapshot for in-flight readers.
            self._snapshots.discard_own(stop=snapshot_id)
            self._changes.discard_own(stop=snapshot_id)

    def _snapshot_no(self) -> int:
        snapshots = self._snapshots.folders()
        if not snapshots:
            raise FileNotFoundError(f"No table has been created at {self.path}.")
        return max(snapshots)
