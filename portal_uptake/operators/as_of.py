"""Point-in-time join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from portal_uptake.operators.slices import SLICE_COLUMN, Slicer

_SORT_COLUMNS = ("_time", "_event")


def join_as_of(
    events: DataFrame,
    versions: DataFrame,
    *,
    key: str,
    event_id: str,
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event time.

    ``event_id`` must be numeric, unique and non-null. Each key must have at most one version per timestamp,
    and a version with a null timestamp is effective from the beginning. Events that have a null key or
    timestamp, or that precede all versions, get null version columns.

    Events and versions are sorted into one timeline per key and versions are forward-filled, so the cost
    is linear even if a key has many of both. Long timelines are split into slices.
    """
    version_columns = [name for name in versions.columns if name != key]
    version_rows = versions.filter(col(key).isNotNull()).select(
        key,
        col(version_time).alias("_time"),
        lit(None).cast(events.schema[event_id].dataType).alias("_event"),
        struct(*version_columns).alias("_version"),
    )
    event_rows = events.withColumnsRenamed({event_time: "_time", event_id: "_event"})
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)

    slicer = Slicer.fit(timeline, key, _SORT_COLUMNS)
    slice_start_versions = _forward_fill_slice_versions(
        slicer.cut_rows(version_rows), key
    )
    fill_window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(*_SORT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_version = when(
        col("_time").isNotNull(), last("_version", ignorenulls=True).over(fill_window)
    )
    return (
        slicer.all_rows(timeline)
        .unionByName(slice_start_versions, allowMissingColumns=True)
        .withColumn("_version", effective_version)
        .filter(col("_event").isNotNull())
        .withColumnsRenamed({"_time": event_time, "_event": event_id})
        .select(*events.columns, "_version.*")
    )


def _forward_fill_slice_versions(versions: DataFrame, key: str) -> DataFrame:
    """Forward-fill each slice's last version, up to and including the next slice that has a version."""
    last_versions = versions.groupBy(key, SLICE_COLUMN, "_last_slice").agg(
        max_by("_version", struct("_time")).alias("_version"),
        F.max("_time").alias("_time"),
    )
    end_slice = coalesce(
        lead(SLICE_COLUMN).over(Window.partitionBy(key).orderBy(SLICE_COLUMN)),
        col("_last_slice"),
    )
    return (
        last_versions.withColumn("_reach", end_slice)
        .filter(col("_reach") > col(SLICE_COLUMN))
        .select(
            key,
            "_time",
            "_version",
            explode(sequence(col(SLICE_COLUMN) + 1, "_reach")).alias(SLICE_COLUMN),
        )
    )
