"""Load site CSV files once into the typed tables used by the patient master and visit reports."""

from __future__ import annotations

import json
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit, nullif

from portal_uptake.functions.text import MISSING, standard_label
from portal_uptake.jobs.ingest import write_table_atomically
from portal_uptake.plans.encounters import clean_encounters
from portal_uptake.plans.master import build_master
from portal_uptake.plans.patients import clean_patients
from portal_uptake.session import run_concurrently
from portal_uptake.sources import files
from portal_uptake.sources.csv_outputs import write_table
from portal_uptake.sources.deliveries import Delivery, parse_encounter_dates_per_file
from portal_uptake.sources.layouts import PATIENTS, VISIT_FIELDS, VISITS, Layout
from portal_uptake.sources.tables import read_table, table_path

_DETAIL_COLUMNS = [field.name for field in VISIT_FIELDS]


class SiteTables:
    """A directory containing the cleaned ``patients`` table and the unfiltered ``encounters`` table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder)

    def load(
        self,
        patients_path: str,
        encounters_path: str,
        patient_layout: Layout = PATIENTS,
        visit_layout: Layout = VISITS,
    ) -> None:
        """Ingest both deliveries. Invalid files are rejected and listed under ``_set_aside``.

        The load is idempotent: rerunning it with the same files is a no-op, or resumes an interrupted load. Loading
        different files into the same directory raises ``FileExistsError``.
        """
        patients = Delivery.open(self.spark, patients_path, patient_layout)
        encounters = Delivery.open(self.spark, encounters_path, visit_layout)
        pending = [
            delivery for delivery in (patients, encounters) if not self._holds(delivery)
        ]
        run_concurrently(
            self.spark, (partial(self._store, delivery) for delivery in pending)
        )

    def patients(self) -> DataFrame:
        return read_table(self.spark, self.folder, PATIENTS.name)

    def encounters(self) -> DataFrame:
        """Return all records with ``enc_date``, ``counted``, clinic and type, keeping duplicates and unmatched ids."""
        return read_table(self.spark, self.folder, VISITS.name)

    def master(self) -> DataFrame:
        """Return the patient master with distinct counts of ``clinics`` and ``encounter_types`` per patient."""
        counts = {
            f"{name}s": count_distinct(nullif(name, lit(MISSING)))
            for name in _DETAIL_COLUMNS
        }
        counts_df = (
            self.encounters()
            .groupBy("patient_id")
            .agg(*(count.alias(name) for name, count in counts.items()))
        )
        master = build_master(self.patients(), self.encounters())
        return master.join(counts_df, "patient_id", "left").fillna(0, list(counts))

    def _holds(self, delivery: Delivery) -> bool:
        path = table_path(self.folder, delivery.layout.name)
        if not files.exists(self.spark, path):
            return False
        if files.read_text(
            self.spark, self._manifest_path(delivery)
        ) != _build_manifest(delivery):
            raise FileExistsError(f"{path} was loaded from other files.")
        return True

    def _store(self, delivery: Delivery) -> None:
        name = delivery.layout.name
        delivery.log_problems()
        write_table(delivery.problems(), f"{self.folder}/_set_aside/{name}")
        files.write_text(
            self.spark, self._manifest_path(delivery), _build_manifest(delivery)
        )
        df = (
            clean_patients(delivery.rows())
            if name == PATIENTS.name
            else _build_encounter_records(delivery)
        )
        write_table_atomically(df, self.folder, table_path(self.folder, name))

    def _manifest_path(self, delivery: Delivery) -> str:
        return f"{self.folder}/_loaded_{delivery.layout.name}.json"


def _build_encounter_records(delivery: Delivery) -> DataFrame:
    detail_cols = (standard_label(col(name)).alias(name) for name in _DETAIL_COLUMNS)
    df = clean_encounters(parse_encounter_dates_per_file(delivery))
    return df.select(
        "source_order",
        "patient_id",
        "encounter_key",
        "date_text",
        "enc_date",
        "counted",
        *detail_cols,
    )


def _build_manifest(delivery: Delivery) -> str:
    paths = (unquote(part) for file in delivery.files for part in file.pieces)
    return json.dumps(
        {path: files.size_in_bytes(delivery.spark, path) for path in paths}, indent=2
    )
