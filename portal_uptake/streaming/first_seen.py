"""Streams that deduplicate by key and append only the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, min_by, when

from portal_uptake.functions.dates import ISO_DATE
from portal_uptake.operators.joins import join_null_safe, semi_join
from portal_uptake.plans.encounters import clean_encounters
from portal_uptake.plans.patients import clean_rows, deduplicate_patients
from portal_uptake.session import materialize
from portal_uptake.sources.layouts import ENCOUNTERS, PATIENTS, conform
from portal_uptake.sources.stored_tables import BatchStore
from portal_uptake.streaming.base import (
    PATIENT_SCHEMA,
    PersistentStream,
    read_landed_csv,
)
from portal_uptake.streaming.state import in_small_tasks, with_first_seen_rows

_ENCOUNTER_KEY_COLUMNS = ["patient_id", "encounter_key"]


class CleanPatientStream(PersistentStream):
    """Cleans incoming CSV files and appends one row per new patient, preserving that row's ``source_order``.

    Expects a ``watch_files`` source whose files match ``schema``. Existing IDs are semi-joined against the batch's
    IDs, so a small batch does not shuffle the stored table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str = PATIENT_SCHEMA
    ) -> None:
        super().__init__(spark, path)
        self._schema = schema
        self._patients = BatchStore(spark, f"{path}/patients")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if self._patients.holds(batch_id):
            return
        incoming_df = deduplicate_patients(
            clean_rows(
                conform(read_landed_csv(self.spark, batch, self._schema), PATIENTS)
            )
        )
        if (existing_df := self._patients.read()) is not None:
            incoming_df = materialize(incoming_df)
            matched_ids_df = semi_join(
                existing_df.select("patient_id"), incoming_df.select("patient_id")
            )
            incoming_df = join_null_safe(
                incoming_df, matched_ids_df, ["patient_id"], "left_anti"
            )
        self._patients.write_once(batch_id, incoming_df)

    def read(self) -> DataFrame | None:
        return self._patients.read()


class DistinctEncounterStream(PersistentStream):
    """Deduplicates encounters by patient ID and encounter key, so redelivered rows do not inflate counts.

    Rows missing either key cannot be deduplicated and are written to a quarantine table.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_formats: Sequence[str] = (ISO_DATE,)
    ) -> None:
        super().__init__(spark, path)
        self._date_formats = date_formats
        self._encounters = BatchStore(spark, f"{path}/encounters")
        self._quarantine = BatchStore(spark, f"{path}/quarantine")

    def transform(self, raw_df: DataFrame) -> DataFrame:
        clean_df = clean_encounters(
            conform(raw_df, ENCOUNTERS), date_formats=self._date_formats
        )
        return with_first_seen_rows(
            clean_df.select(
                *_ENCOUNTER_KEY_COLUMNS, "source_order", "enc_date", "date_text"
            ),
            _ENCOUNTER_KEY_COLUMNS,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Put each row with a missing key in its own group, so a single aggregation feeds both tables.
        quarantine_keys = (
            when(~_has_dedup_keys(), col(name)).alias(f"own_{name}")
            for name in ("source_order", "date_text")
        )
        with in_small_tasks(
            batch.filter(_has_dedup_keys() | ~col("is_new"))
        ) as staged_df:
            aggregated_df = materialize(
                staged_df.groupBy(*_ENCOUNTER_KEY_COLUMNS, *quarantine_keys).agg(
                    F.min("source_order").alias("source_order"),
                    min_by("enc_date", "source_order").alias("enc_date"),
                    bool_or("is_new").alias("is_new"),
                )
            )
        columns = (*_ENCOUNTER_KEY_COLUMNS, "source_order", "enc_date")
        quarantine_df = aggregated_df.filter(~_has_dedup_keys()).select(
            *columns, col("own_date_text").alias("date_text")
        )
        self._quarantine.write_once(batch_id, quarantine_df)
        self._encounters.write_once(
            batch_id, aggregated_df.filter("is_new").select(*columns)
        )

    def read(self) -> DataFrame | None:
        return self._encounters.read()

    def read_quarantine(self) -> DataFrame | None:
        return self._quarantine.read()


def _has_dedup_keys() -> Column:
    return col("patient_id").isNotNull() & col("encounter_key").isNotNull()
