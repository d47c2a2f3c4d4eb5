"""Incrementally update the patient master table from a stream of encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from portal_uptake.functions.dates import ISO_DATE
from portal_uptake.jobs.master_store import MasterStore
from portal_uptake.sources.layouts import ENCOUNTERS, conform
from portal_uptake.streaming.base import PersistentStream


class MasterStream(PersistentStream):
    """Adds each batch's totals to the master table. The result is independent of batch order.

    ``patients`` holds the cleaned patients used to initialize a new table. ``date_formats`` is a parameter because
    a stream has no well-defined first row to infer the format from.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        patients: DataFrame,
        date_formats: Sequence[str] = (ISO_DATE,),
    ) -> None:
        super().__init__(spark, path)
        self._master = MasterStore(spark, path, date_formats)
        self._master.create_once(patients)

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return conform(raw_df, ENCOUNTERS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._master.add(batch_id, batch)

    def read(self) -> DataFrame:
        return self._master.read()
