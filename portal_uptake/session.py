"""Spark session setup, task size and broadcast thresholds, and shared storage for intermediate data."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from portal_uptake.sources.files import remove_folder

Result = TypeVar("Result")

ROWS_PER_TASK = "spark.portalUptake.rowsPerTask"
BROADCAST_BYTES = "spark.portalUptake.broadcastBytes"

# Keep Parquet row groups small even when individual rows are megabytes in size.
_WORK_TABLE_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
# Approximate compressed shuffle size of a narrow row, such as an ID and a count.
_SHUFFLED_ROW_BYTES = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the study's jobs. ``master`` defaults to the value passed to spark-submit."""
    builder = (
        SparkSession.builder.appName("portal-uptake")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Disable the Spark UI because query plans can contain patient labels as literals.
        .config("spark.ui.enabled", "false")
        # Capturing the Python call site of every column expression slows down plan construction.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(settings or {}))
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings and restore their previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a group or table is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "250000"))


def estimate_task_count(*tables: DataFrame) -> int:
    """Estimate the task count from total rows, with at least one per core. ``tables`` must be cheap to count."""
    spark = tables[0].sparkSession
    row_count = sum(table.count() for table in tables)
    return max(
        math.ceil(row_count / rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def tasks_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Set scan and shuffle parallelism within the ``with`` block from the row count of ``tables``.

    Spark sizes partitions by compressed bytes. IDs and labels compress so well that a task would otherwise buffer
    millions of rows while aggregating or sorting. Each Parquet row group is still scanned by a single task.
    """
    spark = tables[0].sparkSession
    task_count = estimate_task_count(*tables)
    settings = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.shuffle.partitions": str(
            max(task_count, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            rows_per_task(spark) * _SHUFFLED_ROW_BYTES
        ),
    }
    with temporary_settings(spark, settings):
        yield


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 1024 * 1024)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or _temporary_folder().name)
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows. Using Arrow embeds them in the plan, so no Python worker is needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Unlike ``materialize``, this resets the plan's size estimate to the actual file size. Iterative jobs need this:
    the estimate otherwise compounds with each iteration and soon takes longer to compute than the iteration itself.
    """
    return _write_and_read(df, new_work_folder(df.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``store`` whose tables are deleted when the ``with`` block exits."""
    folder = new_work_folder(spark, "scratch")
    try:
        yield lambda df: _write_and_read(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        remove_folder(spark, folder)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run a few independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Wait for all actions to finish, then return their results or raise the first error, in submission order.
    """
    get_shared_folder(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    # Shuffle files are not reused once the table is written, so clean them up immediately to free disk space.
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        df.write.options(**_WORK_TABLE_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="portal-uptake-", ignore_cleanup_errors=True
    )
