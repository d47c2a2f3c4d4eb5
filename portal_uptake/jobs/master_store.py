"""A persisted patient master whose encounter aggregates are updated incrementally with each delivery."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, zeroifnull

from portal_uptake.functions.dates import DATE_FORMATS
from portal_uptake.plans.encounters import (
    clean_encounters,
    detect_date_formats,
    aggregate_by_patient,
)
from portal_uptake.plans.master import with_count_group
from portal_uptake.session import estimate_task_count
from portal_uptake.sources import files
from portal_uptake.sources.stored_tables import MergeOnReadTable


class MasterStore:
    """Stores only encounter totals, so earlier deliveries are never reprocessed.

    If ``date_formats`` is omitted, the format is inferred from the first date delivered and saved with the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_formats: Sequence[str] | None = None
    ) -> None:
        self._spark = spark
        self._table = MergeOnReadTable(spark, f"{path}/master", _add_totals)
        self._date_formats = date_formats
        self._date_formats_file = f"{path}/date_formats.json"

    def create_once(self, patients: DataFrame) -> None:
        """Create the table from cleaned patients with zero encounters, if it does not exist."""
        initial_totals = {
            "encounter_count": lit(0).cast("bigint"),
            "last_encounter_date": lit(None).cast("timestamp_ntz"),
        }
        self._table.create_once(with_count_group(patients.withColumns(initial_totals)))

    def add(self, batch_no: int, encounter_rows: DataFrame) -> None:
        """Add a batch of conformed encounter rows. No-op if ``batch_no`` has already been applied."""
        if self._table.needs(batch_no):
            formats = self._date_formats or self._chosen_formats(encounter_rows)
            encounters = clean_encounters(encounter_rows, date_formats=formats)
            if "enc_date" not in encounters.columns:
                encounters = encounters.withColumn(
                    "enc_date", lit(None).cast("timestamp_ntz")
                )
            self._table.apply(
                batch_no, aggregate_by_patient(encounters).drop("row_count")
            )

    def read(self) -> DataFrame:
        return self._table.read()

    def _chosen_formats(self, encounter_rows: DataFrame) -> Sequence[str]:
        formats_json = files.read_text(self._spark, self._date_formats_file)
        if formats_json:
            return json.loads(formats_json)
        detected_formats = detect_date_formats(encounter_rows)
        if detected_formats:
            files.write_text(
                self._spark, self._date_formats_file, json.dumps(detected_formats)
            )
        # If the batch has no dates, defer format detection to a later batch.
        return detected_formats or DATE_FORMATS


def _add_totals(master: DataFrame, totals: DataFrame) -> DataFrame:
    # Each id has one row per batch, so there is no key skew. The join reuses this partitioning unless the totals
    # are broadcast.
    partitioned_totals = totals.repartition(
        estimate_task_count(master, totals), "patient_id"
    )
    increments = partitioned_totals.groupBy("patient_id").agg(
        F.sum("encounter_count").alias("added_count"),
        F.max("last_encounter_date").alias("added_date"),
    )
    updated_master = master.join(increments, "patient_id", "left").withColumns(
        {
            "encounter_count": col("encounter_count") + zeroifnull("added_count"),
            "last_encounter_date": greatest("last_encounter_date", "added_date"),
        }
    )
    return with_count_group(updated_master).select(*master.columns)
