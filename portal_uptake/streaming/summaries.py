"""Incrementally update the age, race and smoking summaries from a stream of patient updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from portal_uptake.jobs.patient_store import PatientStore
from portal_uptake.plans.groups import (
    activation_rate,
    explode_dimensions,
    summed_counts,
)
from portal_uptake.plans.summaries import STUDY_SUMMARIES
from portal_uptake.sources.stored_tables import BatchStore
from portal_uptake.sources.tables import conform_updates
from portal_uptake.streaming.base import PersistentStream


class SummaryStream(PersistentStream):
    """Upserts each batch into the patient table and publishes a new version of the summaries.

    ``patients`` holds the cleaned patients used to initialize a new table and is aggregated only once. Each batch then
    applies integer deltas, subtracting the affected patients from their old groups and adding them to their new ones.
    """

    def __init__(self, spark: SparkSession, path: str, patients: DataFrame) -> None:
        super().__init__(spark, path)
        self._patients = PatientStore(spark, path)
        self._patients.create_once(patients)
        # Version n holds the counts after n batches.
        self._editions = BatchStore(spark, f"{path}/summaries")
        if not self._editions.folders():
            self._editions.write_once(
                0, _aggregate_counts(_signed_counts(self._patients.read(), 1))
            )

    def transform(self, raw_df: DataFrame) -> DataFrame:
        return conform_updates(raw_df)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Write the summaries first: the patients' previous groups are no longer available after the merge.
        if not self._editions.holds(batch_id + 1):
            before_df, after_df = self._patients.preview(batch)
            deltas_df = _signed_counts(before_df, -1).unionByName(
                _signed_counts(after_df, 1)
            )
            previous_df = self._editions.read_latest().drop("activation_rate")
            self._editions.write_once(
                batch_id + 1, _aggregate_counts(previous_df.unionByName(deltas_df))
            )
        self._patients.merge(batch_id, batch)

    def read(self) -> DataFrame:
        return self._editions.read_latest().select(
            "dimension", "label", "n", "activation_rate"
        )


def _signed_counts(patients: DataFrame, sign: int) -> DataFrame:
    """Return count deltas per patient and dimension. A null ID contributes to a group's rate but not to ``n``."""
    return explode_dimensions(
        patients, list(STUDY_SUMMARIES.values()), ["patient_id", "activated_flag"]
    ).select(
        "dimension",
        "label",
        (col("patient_id").isNotNull().cast("int") * sign).alias("n"),
        lit(sign).alias("patients"),
        (col("activated_flag") * sign).alias("activated"),
    )


def _aggregate_counts(counts_df: DataFrame) -> DataFrame:
    totals_df = counts_df.groupBy("dimension", "label").agg(
        F.sum("n").alias("n"), *summed_counts()
    )
    return totals_df.filter(col("patients") > 0).select("*", activation_rate())
