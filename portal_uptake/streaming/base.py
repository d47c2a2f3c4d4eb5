"""Shared streaming components: source schemas, file readers and a base class for checkpointed streams."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from portal_uptake.session import create_local_dataframe, temporary_settings
from portal_uptake.sources.csv_records import CsvFiles
from portal_uptake.sources.deliveries import read_with_schema
from portal_uptake.streaming.state import state_settings

PATIENT_SCHEMA = (
    "source_order bigint, durable_key string, portal_status string, patient_birth_year_bin string, "
    "smoking_status string, omb_race string, omb_ethnicity string, first_race string, "
    "sex_assigned_at_birth string, notes string"
)
UPDATE_SCHEMA = f"{PATIENT_SCHEMA}, extracted_at timestamp_ntz"
ENCOUNTER_SCHEMA = "source_order bigint, patient_durable_key string, encounter_key string, encounter_date string"


def watch_parquet(
    spark: SparkSession, folder: str, schema: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``folder``, forwarding options such as ``maxBytesPerTrigger`` to the reader."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(str(folder))
    )


def watch_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream the ``path`` of each file that lands under ``folder``, without reading its contents."""
    file_schema = "path string, modificationTime timestamp, length long, content binary"
    reader = (
        spark.readStream.format("binaryFile")
        .schema(file_schema)
        .options(recursiveFileLookup="true", **options)
    )
    return reader.load(str(folder)).select("path")


def read_landed_csv(spark: SparkSession, batch: DataFrame, schema: str) -> DataFrame:
    """Read the CSV files listed in a ``watch_files`` micro-batch.

    Raises if a header does not match ``schema`` or a quote is unclosed. Supports LF and CRLF line endings and
    multiline records, while still splitting large files across tasks.
    """
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", row.path) for row in batch.collect()]
    return (
        read_with_schema(CsvFiles(spark, *paths), schema)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


class PersistentStream(ABC):
    """Base class for streams that store their tables and checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @abstractmethod
    def transform(self, raw_df: DataFrame) -> DataFrame:
        """Transform the raw input into the stream whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch. Implementations must be idempotent.

        Evaluating a batch commits its state, so a stateful stream must evaluate each batch exactly once.
        """

    @abstractmethod
    def read(self) -> DataFrame | None:
        """Return the current result, which may be None before the first batch."""

    def start(
        self,
        source_df: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        With a trigger ``interval`` the query runs indefinitely; otherwise it processes the available data and stops.
        ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first start.
        """
        writer = (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with temporary_settings(
            self.spark, state_settings(self.spark, state_partitions)
        ):
            return writer.option("checkpointLocation", f"{self.path}/progress").start()
