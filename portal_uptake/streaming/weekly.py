"""Compute weekly encounter and distinct patient counts by portal activation cohort from a stream of encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from portal_uptake.functions.dates import ISO_DATE, week_start
from portal_uptake.operators.joins import semi_join
from portal_uptake.plans.encounters import clean_encounters
from portal_uptake.session import materialize
from portal_uptake.sources.layouts import ENCOUNTERS, conform
from portal_uptake.sources.stored_tables import BatchStore
from portal_uptake.streaming.base import PersistentStream
from portal_uptake.streaming.state import in_small_tasks, with_first_seen_rows

_PATIENT_WEEK_KEY_COLUMNS = ["week_start", "patient_id"]


class WeeklyEncounterStream(PersistentStream):
    """Publishes exact totals per week and cohort after each batch, updating past weeks for late-arriving rows.

    The state tracks (week, patient) pairs, so each batch adds its encounters to the previous totals but counts a
    patient only once per week. ``patients`` holds the cleaned patients whose activation flags define the cohorts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        patients: DataFrame,
        date_formats: Sequence[str] = (ISO_DATE,),
    ) -> None:
        super().__init__(spark, path)
        self._date_formats = date_formats
        self._totals = BatchStore(spark, f"{path}/totals")
        flag_store = BatchStore(spark, f"{path}/flags")
        flag_store.write_once(0, patients.select("patient_id", "activated_flag"))
        self._flags = flag_store.read()

    def transform(self, raw_df: DataFrame) -> DataFrame:
        encounters_df = (
            clean_encounters(
                conform(raw_df, ENCOUNTERS), date_formats=self._date_formats
            )
            .select(
                week_start(col("enc_date")).alias("week_start"), "patient_id", "counted"
            )
            .dropna()
        )
        return with_first_seen_rows(encounters_df, _PATIENT_WEEK_KEY_COLUMNS)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        flag = col("activated_flag")
        cohort = (
            when(flag == 1, "activated")
            .when(flag == 0, "not activated")
            .otherwise("unlisted")
        )
        # Pre-aggregate to one row per patient and week, so placeholder IDs cannot skew the join.
        with in_small_tasks(batch) as staged_df:
            patient_weeks_df = materialize(
                staged_df.groupBy(*_PATIENT_WEEK_KEY_COLUMNS).agg(
                    count_if("counted").alias("encounter_count"),
                    count_if("is_new").alias("patients"),
                )
            )
        flags_df = semi_join(self._flags, patient_weeks_df.select("patient_id"))
        counts_df = flags_df.join(patient_weeks_df, "patient_id", "right").withColumn(
            "cohort", cohort
        )
        previous_df = self._totals.read_latest()
        if previous_df is not None:
            counts_df = counts_df.unionByName(previous_df, allowMissingColumns=True)
        totals_df = counts_df.groupBy("week_start", "cohort").agg(
            F.sum("encounter_count").alias("encounter_count"),
            F.sum("patients").alias("patients"),
        )
        self._totals.write_once(batch_id, totals_df)

    def read(self) -> DataFrame | None:
        return self._totals.read_latest()
